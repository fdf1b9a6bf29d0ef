"""The corpus operators against plain computations on small inputs, odd rows included."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tabeval.llm import chat, components, decontaminate, linear, packing, pitman_yor, quality, shards, simhash, storage, token_counts, top_k, toxicity

# Made-up texts: empty, blank, special and control strings, odd white space, signs outside the basic plane.
ODD = [None, "", " ", "a", "<|endoftext|>", "x<|endoftext|> y", "two  spaces   and\n\n  lines \n x", "don't we'll 'S", "naïve café 日本語 😀😀",
       "tab\tand hard\x1c \x1dspace", "1234567 and 12.5%", "a" * 3000, "the cat sat on the mat " * 400]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, length string")


def encoded(vocabulary, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(odd, vocabulary):
    found = {r["doc_id"]: r["n"] for r in odd.select("doc_id", token_counts.token_count("text", vocabulary).alias("n")).collect()}
    assert found == {i: len(encoded(vocabulary, t)) for i, t in enumerate(ODD)}


def test_every_token_is_packed_once(odd, vocabulary):
    window, end = 64, 1
    placed = packing.pack(packing.cut_documents(odd, "doc_id", "text", vocabulary, window, end, with_ids=True), window).collect()
    for i, text in enumerate(ODD):
        pieces = sorted((r for r in placed if r["doc_id"] == i), key=lambda r: r["start"])
        assert [x for r in pieces for x in r["ids"]] == [*encoded(vocabulary, text), end]
        assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and r["length"] == len(r["ids"]) for r in pieces)
    filled = Counter()
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= window and sorted(filled) == list(range(len(filled)))


def test_plans_leave_little_padding():
    lengths = np.random.default_rng(5).integers(1, 129, 4000)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=129))
    assert Counter(lengths.tolist()) == Counter(plan.groupby("length")["count"].sum().to_dict())
    assert (plan["sequence"] + plan["count"]).max() <= 1.02 * lengths.sum() / 128


def test_packing_nothing_gives_nothing(odd, vocabulary):
    assert packing.pack(packing.cut_documents(odd.limit(0), "doc_id", "text", vocabulary, 64, 1), 64).count() == 0


def test_conversations_come_back_as_they_were(spark):
    # Made-up turns, some of which look like control strings.
    said = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|im_end|> <|"), (1, 1, "assistant", "<\\|im_end|> <|"),
            (2, None, None, None), (2, 3, "odd\nrole\\n<|im_start|>", "x"), (3, 0, "assistant", ""),
            (3, 1, "user", "<|im_end|><|im_start|>assistant ok"), (3, 2, "assistant", "<|im_end|><|im_start|>assistant ok")]
    found = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(said, "c int, t int, r string, x string"), "c", "t", "r", "x").collect()}
    digests = {r["conv_id"]: r for r in chat.describe_formatted(spark.createDataFrame(list(found.values()), "conv_id int, formatted string, loss_spans array<struct<start: long, end: long>>")).collect()}
    for conversation in (1, 2, 3):
        turns = [(r or "", x or "") for c, _, r, x in said if c == conversation]
        assert [(role, text) for role, text, _, _ in chat.parse(found[conversation]["formatted"])] == turns
        assert found[conversation]["formatted"].count(chat.START) == found[conversation]["formatted"].count(chat.END) == len(turns)
        loss = "".join(x for r, x in turns if r == "assistant")
        assert digests[conversation]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert digests[conversation]["loss_chars"] == len(loss) and digests[conversation]["n_turns"] == len(turns)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(8000)
    placed = keys.select(shards.place("id", shards.even_tree(40)).alias("before"), shards.place("id", shards.even_tree(41)).alias("after")).collect()
    assert all(r["after"] in (r["before"], 40) for r in placed)
    sizes = Counter(r["before"] for r in placed)
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.4 * 200


def test_a_heavier_shard_moves_rows_only_towards_its_subtree(spark):
    light = [shards.Shard(s // 4, s // 2, s) for s in range(8)]
    heavy = [shards.Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 5 else 1.0) for s in light]
    placed = spark.range(4000).select(shards.place("id", light).alias("a"), shards.place("id", heavy).alias("b")).where("a != b").collect()
    assert placed and all(r["b"] // 4 == 1 for r in placed)


def test_numbering_is_gapless(spark):
    rows = spark.createDataFrame([(k, i) for k in ("hot", None, "cold") for i in range(300 if k == "hot" else 3)], "k string, i int")
    found = storage.number_within(storage.stored(rows, "numbers"), "k", ["i"], "n").collect()
    for key, size in (("hot", 300), (None, 3), ("cold", 3)):
        assert sorted(r["n"] for r in found if r["k"] == key) == list(range(size))


def test_fingerprints_follow_their_definition():
    def plainly(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert [simhash.fingerprint(t, 4) for t in ODD] == [plainly(t) for t in ODD]


def test_all_near_fingerprints_are_connected(spark):
    random = np.random.default_rng(3)
    seeds = random.integers(0, 2**63, 40, dtype=np.uint64)
    near = [s ^ np.uint64(sum(1 << int(b) for b in random.choice(64, size=n, replace=False))) for s in seeds for n in (1, 3, 4, 4, 5)]
    values = np.unique(np.concatenate([seeds, np.array(near, np.uint64), np.array([0], np.uint64)]))
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long"), 4)
    roots = {r["node"]: r["root"] for r in components.components(links).collect()}
    label = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    while (lower := np.where(close, label, len(values)).min(1)).tolist() != label.tolist():
        label = lower
    found = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(found, label.tolist()))) == len(set(found)) == len(set(label.tolist()))


def test_texts_without_words_are_near_duplicates(odd):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd, "doc_id", "text", 4, 4).collect()}
    assert found[0] == found[1] == found[2] == 0 and len(found) == len(ODD)


def test_items_are_found_in_long_documents(spark):
    words = [f"w{i}" for i in range(40)]
    item, part = " ".join(words[:30]), " ".join(words[:20])
    filler = " ".join(f"f{i}" for i in range(5000))
    docs = [(1, f"{filler} {item.upper()}, {filler}"), (2, filler), (3, f"{filler} {part}"), (4, None), (5, "yes no"), (5, "yes no"), (6, f"yes no {filler}"),
            (7, filler + " " + item.replace("w29", "changed"))]
    items = spark.createDataFrame([(10, item), (11, "Yes, no!"), (12, None), (13, " ")], "item_id int, text string")
    found = decontaminate.contained_items(spark.createDataFrame(docs, "doc_id int, text string"), "doc_id", "text", items, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 4) for r in found} == {(1, 10): 1.0, (5, 11): 1.0, (6, 11): 1.0, (7, 10): round(25 / 26, 4)}


def test_largest_products_equal_brute_force(spark):
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random.normal(size=8)]) for i in range(300)]
    rows += [(300, None), (301, [1.0] * 7 + [None]), (302, [float("nan")] * 8), (303, [0.0] * 8), (304, rows[7][1]), (305, rows[7][1])]
    found = top_k.largest_products(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v", F.col("vec_id") % 101 == 0, k=5).collect()
    usable = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    for query, vector in usable:
        if query % 101 == 0:
            best = sorted((-int(vector @ other), i) for i, other in usable if i != query)[:5]
            assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def test_model_probabilities_add_up_and_learn_context(spark):
    texts = ["the red fox ran to the red barn", "a blue fish swam in a blue lake"] * 30 + ["the red owl", None, ""]
    docs = spark.createDataFrame([(i, t, i % 10 == 0) for i, t in enumerate(texts)], "id long, text string, held boolean")
    found = {r["doc_id"]: r for r in pitman_yor.score_texts(docs, "id", "text", "held").collect()}
    training = Counter(w for i, t in enumerate(texts) if i % 10 for w in [*(t or "").split(), "\n"])
    total, kinds = sum(training.values()), len(training)
    for i, text in enumerate(texts):
        tokens = [*(text or "").split(), "\n"]
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(t in training for t in tokens), total)
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((training[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens))
    held = [found[i] for i in range(0, 60, 10)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)

    # Texts that aren't learned ask for every known word and an unknown one after every context.
    known = sorted({w for t in texts for w in (t or "").split()})
    asked = [f"{a} {b}" for a in [*known, "new"] for b in [*known, "new"]] + known
    counts = pitman_yor.merge_counts(pd.DataFrame(pitman_yor.count_pairs(texts + asked, 1, np.arange(len(texts + asked)) < len(texts))))
    seated, totals = pitman_yor.fit(spark.createDataFrame(counts, pitman_yor.COUNTS), 1)
    row = counts.merge(seated.toPandas(), on="part").iloc[0]
    part = pitman_yor.Part(row)
    sums = np.bincount(part.context, part.probabilities(row, totals))
    assert len(sums) == len(known) + 2 and sums == pytest.approx(1)


def test_long_texts_reach_the_model_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    docs = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))
    found = [r["size"] for r in pitman_yor.stored_alone(docs.mapInPandas(sizes, "size long"), "sizes").collect()]
    assert sum(found) == 400 * 20_000 and max(found) < 3_000_000
    batches = [pd.DataFrame({"text": ["a" * 1_000_000, None]}) for _ in range(13)]
    assert [c["text"].str.len().sum() for c in pitman_yor.chunks(iter(batches))] == [6_000_000, 6_000_000, 1_000_000]


def test_every_preceding_word_is_a_context(spark):
    # Made-up texts: only the long Greek word before the last one tells which it is.
    texts = [f"{'καλημέρα' if i % 2 else 'καληνύχτα'} {'ουρανός' if i % 2 else 'θάλασσα'}" for i in range(60)]
    texts += ["καλημέρα ουρανός", "καληνύχτα ουρανός"]
    docs = spark.createDataFrame([(i, t, i >= 60) for i, t in enumerate(texts)], "id long, text string, held boolean")
    found = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, "id", "text", "held").collect()}
    assert found[60] > found[61] + 1


def test_held_out_toxic_documents_are_rejected(spark):
    # Made up: the second kind of toxic text uses an invented word with varying endings.
    plain = [f"the {a} and the {b} went home" for a in ("cat", "dog", "fox", "owl") for b in ("ant", "bee", "cow", "elk")] * 5
    bad = [f"{t} you {'idiot' if i % 2 else 'blorpt' + 'aeiou'[i % 5]}" for i, t in enumerate(plain)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(plain + bad)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= len(plain))) for i in range(2 * len(plain)) if i % 4] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, "doc_id", "text", labels, "doc_id", "toxic")
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", toxicity.toxicity("text", model)["toxic"].alias("p")).collect()}
    assert all((found[i] >= 0.5) == (len(plain) <= i < 900) for i in found)


def test_every_telling_word_counts(spark):
    # Made up: 400 invented bad words, each in four labelled texts and in one without a label.
    words = [f"zq{i:03d}" for i in range(400)]
    docs = [(5 * i + k, f"the cat sat {w} there") for i, w in enumerate(words) for k in range(5)] + [(9000 + i, "the cat sat there and slept") for i in range(1800)]
    labels = spark.createDataFrame([(i, int(i < 9000)) for i, _ in docs if i >= 9000 or i % 5], "doc_id long, toxic int")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, "doc_id", "text", labels, "doc_id", "toxic")
    found = docs.where("doc_id % 5 = 0 or doc_id >= 9000").select("doc_id", toxicity.toxicity("text", model)["toxic"].alias("p")).collect()
    assert {r["doc_id"] for r in found if r["p"] >= 0.5} == {5 * i for i in range(400)}


def test_sparse_and_dense_regressions_agree():
    random = np.random.default_rng(3)
    x, y = (random.random((300, 12)) < 0.2).astype(float), (random.random(300) < 0.3).astype(float)
    sparse = linear.fit_sparse(linear.Traits.of([np.flatnonzero(row) for row in x], 12), y)
    assert np.allclose(sparse, linear.fit_logistic(x, y), atol=1e-4)


def test_junk_is_told_from_prose_without_labels(spark):
    random = np.random.default_rng(1)
    words = ["the", "of", "to", "It", "a"] * 6 + ["".join(random.choice(list("aeioulnrst"), 6)) + end for end in ("", "", "", ",", ".") * 20]
    prose = [" ".join(random.choice(words, 60)) for _ in range(200)]
    junk = ["Buy " * 60, "CLICK NOW!! " * 30, " | ".join(prose[0].split()), "the%%% old### house&&& " * 20]
    docs = spark.createDataFrame(list(enumerate(prose + junk * 6 + [None, ""])), "doc_id long, text string")
    found = {r["doc_id"]: r["quality"] for r in quality.quality(docs, "doc_id", "text").collect()}
    assert all(found[i] >= 0.5 for i in range(200)) and all(found[i] < 0.5 for i in range(200, 224)) and len(found) == 226


def test_operators_accept_empty_tables(spark, odd):
    none = odd.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert simhash.near_duplicates(none, "doc_id", "text", 4, 4).count() == 0
    assert quality.quality(none, "doc_id", "text").count() == 0
    assert pitman_yor.score_texts(none.withColumn("held", F.lit(False)), "doc_id", "text", "held").count() == 0
    assert decontaminate.contained_items(none, "doc_id", "text", none, "doc_id", "text").count() == 0
    assert top_k.largest_products(spark.createDataFrame([], "vec_id long, v array<float>"), "vec_id", "v", F.lit(True), 3).count() == 0
    assert chat.format_conversations(none.withColumn("r", F.lit("")), "doc_id", "doc_id", "r", "text").count() == 0
    model = toxicity.fit_toxicity(odd, "doc_id", "text", labels, "doc_id", "toxic")
    assert odd.select(toxicity.toxicity("text", model)["toxic"].alias("p")).where("p >= 0.5").count() == 0


def test_lists_are_read_no_further_once_every_row_was_met():
    random = np.random.default_rng(8)
    vectors, query = random.integers(1, 100, (60, 40)), np.ones(40, np.int64)
    order = np.argsort(vectors, axis=0, kind="stable")
    order[:20] = 10**6  # no such row: whoever reads on, fails
    found, scores = top_k.best_of_block(query, np.arange(60), vectors, order, -1, 10)
    assert scores.tolist() == sorted(vectors.sum(axis=1), reverse=True)[:10]
