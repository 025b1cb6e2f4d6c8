"""Tell the languages of a text, also where several are mixed.

Each language has a model of letter trigrams. The words of a document are taken as drawn
from a mixture of the languages, whose proportions are estimated by expectation
maximisation. Of the sets of the one, two, ... most frequent languages, the one with the
best likelihood is chosen after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import labelled_sample

BUCKETS = 1 << 16
#: Documents that a language's model is learned from, at most.
TRAIN_PER_LANGUAGE = 2_000
MOST_MIXED = 4
UNKNOWN = "und"
#: Texts in a learned language fit by 1.5 to 6; most in another language with the same letters by less.
LEAST_FIT = 1.5
#: Code points that are read together.
CHUNK = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts some at a time: place of the first, trigram numbers, where each word
    starts among them, and the number of words per text.

    Every letter gives the trigram around it; other characters only part words.
    """
    first = 0
    while first < len(texts):
        part, size = [], 0
        while first + len(part) < len(texts) and size < CHUNK:
            part.append((texts[first + len(part)] or "").lower())
            size += len(part[-1]) + 1
        points = np.frombuffer("\n".join(["", *part, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        at = np.flatnonzero(letter)
        seen = np.where(letter, points, 0).astype(np.uint64)
        grams = seen[at - 1] * np.uint64(0x9E3779B97F4A7C15) + seen[at] * np.uint64(0xC2B2AE3D27D4EB4F)
        grams += seen[at + 1] * np.uint64(0x165667B19E3779F9)
        starts = np.flatnonzero(~letter[at - 1])
        ends = np.cumsum([len(t) + 1 for t in part])
        words = np.diff(np.searchsorted(at[starts], ends, "right"), prepend=0)
        yield first, ((grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(
            np.int64), starts, words
        first += len(part)


def learn(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """The languages, and the log probability of each trigram (rows) in them.

    Learned from a sample of up to about ``TRAIN_PER_LANGUAGE`` documents per language.
    """
    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                total = sum((np.bincount(g, minlength=BUCKETS) for _, g, _, _ in trigrams(rows["text"].tolist())))
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": name, "gram": used, "n": total[used]})

    sample = labelled_sample(read, "lang", TRAIN_PER_LANGUAGE)
    counts = sample.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    names = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.1)
    table[rows["gram"].to_numpy(int), rows["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int)] += rows["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixtures(likely: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages per text, zero outside the chosen set.

    ``likely`` has a row of log likelihoods per word; texts have one word at least.
    """
    best = likely.max(axis=1, keepdims=True)
    chances = np.exp(likely - best)
    starts, of = np.cumsum(words) - words, np.repeat(np.arange(len(words)), words)
    n_languages = likely.shape[1]

    def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            weighted = chances * shares[of]
            weighted /= weighted.sum(axis=1, keepdims=True) + 1e-30
            shares = np.add.reduceat(weighted, starts) / words[:, None]
        return shares, np.add.reduceat(np.log((chances * shares[of]).sum(axis=1) + 1e-30), starts)

    shares, _ = fit(np.full((len(words), n_languages), 1 / n_languages, np.float32), 12)
    ranks = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1, kind="stable")
    chosen, score = np.zeros_like(shares), np.full(len(words), -np.inf)
    for size in range(1, min(MOST_MIXED, n_languages) + 1):
        some = np.where(ranks < size, shares + 1e-6, 0)
        some, fitted = fit((some / some.sum(axis=1, keepdims=True)).astype(np.float32), 4 if size > 1 else 0)
        fitted = fitted - (size - 1) * np.log(words + 1)
        better = fitted > score
        chosen[better], score[better] = some[better], fitted[better]
    return chosen, score


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Set column ``found``: a struct of ``lang_pred``, the main language, ``score``, its share of
    the words, ``languages``, all that the text mixes, by share, and ``fit``, by how much a letter
    is likelier in these languages than among random ones (as a logarithm).

    A text with a fit under ``LEAST_FIT`` is in none of the languages. A text that is null or has no
    letter is ``und`` with score and fit 0, as are all texts if no language was learned.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("lang_pred string, score double, languages array<string>, fit double")
    def found(texts: pd.Series) -> pd.DataFrame:
        langs, scores, sets = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
        fits = np.zeros(len(texts))
        for first, grams, starts, words in trigrams(texts.tolist()) if names else ():
            some = np.flatnonzero(words)
            if not len(some):
                continue
            likely, n = np.add.reduceat(shared.value[grams], starts), words[some]
            shares, _ = mixtures(likely, n)
            best = np.where(np.repeat(shares > 0, n, axis=0), likely, -np.inf).max(axis=1)
            begins, letters = np.cumsum(n) - n, np.diff(np.append(starts, len(grams)))
            fits[first + some] = np.add.reduceat(best, begins) / np.add.reduceat(letters, begins) + np.log(BUCKETS)
            for i, row in zip((first + some).tolist(), shares):
                order = np.argsort(-row, kind="stable")
                langs[i], scores[i] = names[order[0]], min(1.0, float(row[order[0]]))
                sets[i] = [names[k] for k in order if row[k] > 0]
        return pd.DataFrame({"lang_pred": langs, "score": scores, "languages": sets, "fit": fits})

    return docs.withColumn("found", found(F.col(text).cast("string")))
