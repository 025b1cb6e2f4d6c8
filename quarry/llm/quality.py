"""Score the quality of texts with supervised subword embeddings.

Every word, every run of three and four bytes and every repetition of a word has a
learned vector, found by its hash. A document is the average of its vectors, and a softmax
over it gives the chance of each label. Vectors and output weights are learned together by
stochastic gradient descent. As both steps are linear, a finished model needs just one
number per hash to score a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import labelled_sample
from quarry.llm.shingles import chunks, word_hashes

BITS = 17
REPEATED_WORD = 0
#: Documents that a label is learned from, at most.
TRAIN_PER_LABEL = 4_000
SIZE, EPOCHS, RATE = 8, 8, 1.0


def features(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features of some texts, and which text each belongs to."""
    data = np.frombuffer(b"\n".join([*part, b""]) + b"\n\n\n", np.uint8).astype(np.uint64)
    n, counts = len(data) - 3, np.array([len(t) + 1 for t in part])
    of = np.repeat(np.arange(len(part)), counts)
    three = data[:n] | data[1 : n + 1] << np.uint64(8) | data[2 : n + 2] << np.uint64(16)
    four = three | data[3:] << np.uint64(24) | np.uint64(1 << 32)
    words, n_words = word_hashes(part)
    of_word = np.repeat(np.arange(len(part)), n_words)
    again = np.flatnonzero((words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1]))
    hashed = np.concatenate((three, four, words)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    repeats = np.repeat(again, 8)  # as many as a word has other features
    return (np.concatenate((hashed.astype(np.int64), np.full(len(repeats), REPEATED_WORD))),
            np.concatenate((of, of, of_word, of_word[repeats])))


def rows_of(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Every row of a column of lists, as a view of the column's memory."""
    return [row for chunk in lists.chunks if len(chunk)
            for row in np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy()[1:-1])]


def train(ids: list[np.ndarray], weights: list[np.ndarray], labels: list[int], seed: int = 3) -> np.ndarray:
    """Learn from documents' features ``ids``, their shares ``weights`` and their labels.

    Returns one number per feature and, last, the constant: their average over a text plus
    the constant is the log odds of label 1.
    """
    chance = np.random.default_rng(seed)
    vectors = chance.uniform(-1 / SIZE, 1 / SIZE, (1 << BITS, SIZE)).astype(np.float32)
    out, constant = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(ids), 0
    for _ in range(EPOCHS):
        for i in chance.permutation(len(ids)):
            rate, done = RATE * (1 - done / steps), done + 1
            mean = weights[i] @ vectors[ids[i]]
            scores = mean @ out + constant
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            constant -= 0.1 * rate * error
            # A feature's step is in proportion to its share; the factor makes up for the
            # many features that share a document's step.
            vectors[ids[i]] -= 20 * rate * weights[i][:, None] * back
    return np.append(vectors @ (out[:, 1] - out[:, 0]), constant[1] - constant[0])


def learn(labelled: DataFrame, label: str, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Fit the model to labelled texts, up to about ``TRAIN_PER_LABEL`` of each label.

    Without texts of both labels the model can't tell them apart: it gives the label that
    there is, or even odds.
    """
    read = labelled.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"),
                           F.col(label).cast("int").alias("label"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, part in chunks(batch["text"], lower=False):
                found, of = features(part)
                order = np.argsort(of, kind="stable")
                for i, ids in enumerate(np.split(found[order], np.cumsum(np.bincount(of, minlength=len(part)))[:-1])):
                    used, counts = np.unique(ids, return_counts=True)
                    yield pd.DataFrame({"ids": [used.astype(np.int32)], "label": batch["label"].iloc[first + i],
                                        "weights": [(counts / counts.sum()).astype(np.float32)]})

    sample = labelled_sample(read, "label", TRAIN_PER_LABEL)
    rows = sample.mapInPandas(count, "ids array<int>, label int, weights array<float>").toArrow()
    labels = rows["label"].to_pylist()
    if len(set(labels)) < 2:
        return np.append(np.zeros(1 << BITS), 5.0 * (set(labels) == {1}) - 5.0 * (set(labels) == {0}))
    return train(rows_of(rows["ids"]), rows_of(rows["weights"]), labels)


def score(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """Set column ``score``, the chance of label 1 between 0 and 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        table, out = shared.value, []
        for _, part in chunks(texts, lower=False):
            found, of = features(part)
            sums = np.bincount(of, table[found], len(part)) / np.maximum(np.bincount(of, minlength=len(part)), 1)
            out.append(1 / (1 + np.exp(-np.clip(sums + table[-1], -30, 30))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("score", chance(F.col(text).cast("string")))
