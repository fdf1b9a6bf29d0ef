"""Small neural networks for a 0/1 label, trained by Adam in all tasks at once.

The train rows are kept as matrices. In an epoch every task goes through its own rows in small
batches, starting from the same weights; the mean of what the tasks arrive at starts the next epoch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows that each step of Adam looks at, and how far it goes.
BATCH_ROWS = 256
STEP = 0.003


def layer_weights(weights: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """A matrix per layer, whose last row is added to each product."""
    ends = np.cumsum([(a + 1) * b for a, b in zip(layers, layers[1:])])
    return [part.reshape(a + 1, b).astype(np.float32) for part, a, b in zip(np.split(weights, ends[:-1]), layers, layers[1:])]


def activations(x: np.ndarray, matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Output of every layer: what is positive of its products, and at last the probability of each class."""
    out = [x]
    for i, matrix in enumerate(matrices):
        z = out[-1] @ matrix[:-1] + matrix[-1]
        if i + 1 < len(matrices):
            out.append(np.maximum(z, 0))
        else:
            raised = np.exp(z - z.max(axis=1, keepdims=True))
            out.append(raised / raised.sum(axis=1, keepdims=True))
    return out


def loss_and_slope(x: np.ndarray, y: np.ndarray, matrices: list[np.ndarray]) -> np.ndarray:
    """Log loss of the rows, followed by its derivative by each weight."""
    outputs = activations(x, matrices)
    rows, slopes = np.arange(len(y)), []
    loss = -np.log(np.maximum(outputs[-1][rows, y], 1e-30)).sum(dtype=float)
    delta = outputs[-1].copy()
    delta[rows, y] -= 1
    for matrix, before in zip(reversed(matrices), reversed(outputs[:-1])):
        slopes.append(np.vstack([before.T @ delta, delta.sum(axis=0)]).ravel())
        delta = (delta @ matrix[:-1].T) * (before > 0)
    return np.concatenate([[loss], *reversed(slopes)]).astype(float)


def matrix_blocks(df: DataFrame, features: str, label: str) -> RDD:
    """(features, label) of many rows at a time, kept for the passes to come."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [batch.column(0).flatten().to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["x", "y"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray]:
        y = np.frombuffer(row["y"], np.int64)
        return np.frombuffer(row["x"], np.float32).reshape(len(y), -1), y

    rows = df.select(vector_to_array(features, "float32").alias("x"), F.col(label).cast("long").alias("y")).where("y is not null")
    blocks = rows.mapInArrow(pack, "x binary, y binary").coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return blocks.rdd.map(unpack).filter(lambda block: len(block[1])).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class NetworkModel:
    layers: list[int]
    weights: np.ndarray
    features: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        p = class_probabilities(self.layers, [self.weights], self.features)[0]
        return df.withColumn("_p", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))).drop("_p")


def class_probabilities(layers: list[int], weights: list[np.ndarray], features: str) -> Column:
    """The probability of label 1 under each of several ``weights``, as an array."""
    def score(x: pd.Series) -> pd.Series:
        rows = np.array(x.tolist(), np.float32).reshape(len(x), layers[0])
        return pd.Series(list(np.stack([activations(rows, layer_weights(w, layers))[-1][:, 1] for w in weights], axis=1).astype(float)))

    return F.pandas_udf(score, "array<double>")(vector_to_array(F.col(features), "float32"))


def adam(state: np.ndarray, done: int, x: np.ndarray, y: np.ndarray, layers: list[int]) -> tuple[np.ndarray, int]:
    """Go through the rows once. ``state`` is the weights and the running means of slopes and of their squares."""
    weights, mean, square = state
    for i in range(0, len(y), BATCH_ROWS):
        rows = y[i:i + BATCH_ROWS]
        slope = loss_and_slope(x[i:i + BATCH_ROWS], rows, layer_weights(weights, layers))[1:] / len(rows)
        done += 1
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - STEP * mean / (1 - 0.9**done) / (np.sqrt(square / (1 - 0.999**done)) + 1e-8)
    return np.stack([weights, mean, square]), done


def training_epochs(blocks: RDD, layers: list[int], seed: int) -> Iterator[np.ndarray]:
    """Weights of a network after each epoch over ``blocks``, from random ones."""
    random = np.random.default_rng(seed)
    start = [np.vstack([random.normal(size=(a, b)) * np.sqrt(2 / a), np.zeros((1, b))]) for a, b in zip(layers, layers[1:])]
    start[-1][:] = 0  # so that training needn't first undo random answers
    start = np.concatenate([matrix.ravel() for matrix in start])
    state, done, epoch = np.stack([start, np.zeros_like(start), np.zeros_like(start)]), 0, 0
    while True:
        def train(number: int, part: Iterator[tuple[np.ndarray, np.ndarray]], state=state, done=done, epoch=epoch) -> Iterator[tuple]:
            shuffled, rows = np.random.default_rng([seed, epoch, number]), 0
            for x, y in part:
                order = shuffled.permutation(len(y))
                state, done = adam(state, done, x[order], y[order], layers)
                rows += len(y)
            if rows:
                yield rows * state, rows, rows * done

        added = blocks.mapPartitionsWithIndex(train).treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b)))
        state, done, epoch = added[0] / added[1], added[2] // added[1], epoch + 1
        yield state[0]
