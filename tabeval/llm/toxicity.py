"""Toxicity by a chain of linear classifiers over categories.

Labels only say whether a document is toxic. Two finer categories come before that one: ``insult``,
toxic documents with a word from a short public list, and ``veiled``, toxic ones without any. Each
classifier sees the probabilities of the categories before its own. While training, these come from
models that didn't see the row, so a later classifier learns how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabeval.llm.byte_pairs import Remembered
from tabeval.llm.linear import Traits, fit_sparse, sigmoid
from tabeval.llm.storage import stored

# Common English insults.
INSULTS = frozenset("idiot stupid moron loser dumb pathetic worthless scum trash disgusting clown imbecile fool jerk".split())
CATEGORIES = ("insult", "veiled", "toxic")
WORD = re.compile(r"\w+")
FOLDS = 5


def features(token: str) -> tuple[str, ...]:
    """The words in a token and their first four and five letters, which endings don't change."""
    found = []
    for word in WORD.findall(token):
        found += [word, *(word[:n] + "*" for n in (4, 5) if len(word) >= n)]
    return tuple(found)


def tokens(text: str | None) -> set[str]:
    return set((text or "").lower().split())


@dataclass
class ToxicityChain:
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def rows(self, texts: pd.Series, known: Remembered) -> Traits:
        return Traits.of([set(chain.from_iterable(map(known.__getitem__, tokens(text)))) for text in texts], len(self.vocabulary))

    def lookup(self) -> Remembered:
        at = self.vocabulary
        return Remembered(lambda token: tuple(at[f] for f in features(token) if f in at))

    def probabilities(self, x: Traits) -> np.ndarray:
        """A column for each category, each computed from the ones before it."""
        found = []
        for weights in self.weights:
            found.append(sigmoid(x.times(weights)))
            x = x.beside(found[-1])
        return np.column_stack(found)


def fit_chain(x: Traits, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """One classifier for each column of ``labels``; later ones are trained on out-of-fold probabilities of earlier ones."""
    models = []
    for k, y in enumerate(labels.T):
        models.append(fit_sparse(x, y))
        if k < labels.shape[1] - 1:
            apart = np.zeros(len(y))
            for fold in range(FOLDS):
                held = folds == fold
                apart[held] = sigmoid(x.where(held).times(fit_sparse(x.where(~held), y[~held])))
            x = x.beside(apart)
    return models


def fit_toxicity(docs: DataFrame, doc_id: str, text: str, labels: DataFrame, label_id: str, toxic: str,
                 sample_rows: int = 20_000, least_lift: float = 4, least_documents: int = 3) -> ToxicityChain:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    The vocabulary holds every feature that at least ``least_documents`` toxic documents have and that is at least
    ``least_lift`` times as frequent in toxic ones as in others. Labels that are null or have no document are left out.
    Without any toxic document the chain finds nothing toxic.
    """
    chosen = (labels.select(F.col(label_id).alias("_id"), F.col(toxic).cast("int").alias("toxic")).where("_id is not null and toxic is not null")
              .orderBy(F.xxhash64("_id"), "toxic").limit(sample_rows))
    sample = stored(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
                    .join(F.broadcast(chosen), "_id"), "toxicity_sample")  # the limit bounds what is broadcast

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, texts in batch.groupby("toxic")["text"]:
                seen = Counter()
                for value in texts:
                    seen.update(set(chain.from_iterable(map(features, tokens(value)))))
                yield pd.DataFrame({"feature": list(seen), "toxic": int(kind > 0), "n": list(seen.values())})

    counts = sample.mapInPandas(count, "feature string, toxic int, n long")
    counts = counts.groupBy("feature").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    n_bad, n = sample.agg(F.count_if(F.col("toxic") > 0), F.count("*")).first()
    lift = F.col("bad") / F.lit(float(max(n_bad, 1))) / ((F.col("good") + 0.5) / F.lit(float(n - n_bad + 1)))
    telling = counts.where((F.col("bad") >= least_documents) & (lift >= least_lift)).select("feature")
    known = {row["feature"]: i for i, row in enumerate(telling.orderBy("feature").collect())}  # the sample bounds this

    model = ToxicityChain(known, [])

    @F.pandas_udf("hits array<int>, insult int")
    def described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lookup = model.lookup()
        for batch in texts:
            words = [tokens(t) for t in batch]
            yield pd.DataFrame({"hits": [list(set(chain.from_iterable(map(lookup.__getitem__, w)))) for w in words],
                                "insult": [int(any(not INSULTS.isdisjoint(WORD.findall(t)) for t in w)) for w in words]})

    rows = sample.select((F.col("toxic") > 0).cast("int").alias("toxic"), F.pmod(F.xxhash64("_id"), F.lit(FOLDS)).alias("fold"), described("text").alias("d"))
    rows = rows.select("toxic", "fold", "d.*").toPandas()  # the sample bounds this
    x = Traits.of(rows["hits"], len(known))
    toxic_rows, insults = rows["toxic"].to_numpy(float), rows["insult"].to_numpy(float)
    model.weights = fit_chain(x, np.column_stack([toxic_rows * insults, toxic_rows * (1 - insults), toxic_rows]), rows["fold"].to_numpy())
    return model


def toxicity(text: str | Column, model: ToxicityChain) -> Column:
    """A struct of the probabilities of ``insult``, ``veiled`` and ``toxic``; whole texts are read, nulls count as empty."""
    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lookup = model.lookup()
        for batch in texts:
            yield pd.DataFrame(model.probabilities(model.rows(batch, lookup)).astype(float), columns=list(CATEGORIES))

    return score(F.col(text) if isinstance(text, str) else text)
