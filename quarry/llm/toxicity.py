"""Find insults in texts with a support vector machine over a subsequence string kernel.

Two words are alike if they share subsequences of three letters; letters in between make a
subsequence count less, but it still counts. So an insult is known again with letters
inserted or doubled; other characters inside a word, and spaces between single letters, are
passed over. Word boundaries count as letters.

The labels are of whole texts. Words that stand in many more toxic than clean texts are
the first positive examples, and words of clean texts the negative ones; those that the
machine gets most wrong are added round by round. The Nyström method describes a word by
its kernel with a fixed set of landmark words. As the machine is linear in these and the
kernel is a product over subsequences, a trained machine folds into one number per
subsequence. A second, small model turns the scores of a text's words into its chance of
being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import labelled_sample
from quarry.session import stable

#: Texts of each label that the model is learned from, at most.
TRAIN_PER_LABEL = 6_000
LANDMARKS = 400
NEGATIVES, ROUNDS = 8_000, 5
#: Learned insults that the machine is trained with, at most; the surest ones.
INSULTS = 2_000
DECAY, SPAN = 0.4, 4
RIDGE, TEXT_RIDGE = 1e-5, 1e-3
NEWTON_STEPS = 30
#: Trained words have scores near 1 and -1; one above this counts as an insult.
INSULT = 0.6
#: Distances between the first and second, and second and third letter.
GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a + 1)]
#: How sure it must be that a word is more frequent in toxic texts (twice the log likelihood ratio).
SURE = 16.0
CHUNK = 1 << 19


class Model(NamedTuple):
    weights: np.ndarray  # by subsequence
    constant: float
    text: np.ndarray  # of the features of a text, and a constant


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """1 to 63 for letters (a-z apart), 0 for white space, 255 for what is passed over."""
    out = np.full(0x110000, 255, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            out[i] = i - 96 if "a" <= c <= "z" else 27 + i * 2654435761 % (1 << 32) * 37 // (1 << 32)
        elif c.isspace():
            out[i] = 0
    return out


def symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, a 0 before each, and the number of words per text."""
    points = np.frombuffer("\x02".join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.append(np.flatnonzero(points == 2)[-len(texts):][1:], len(points)) if texts else np.zeros(0, int)
    found = _symbols()[points]
    found[points == 2] = 0
    at = np.flatnonzero(found != 255)
    found = found[at]
    space = found == 0
    first = ~space & np.concatenate(([True], space[:-1]))
    alone = first & np.concatenate((space[1:], [True]))
    # Between two letters that stand alone, the space is passed over.
    joined = space.copy()
    joined[1:-1] &= alone[:-2] & alone[2:]
    joined[[0, -1]] = False
    joined[np.isin(at, ends)] = False
    kept = ~space | (np.concatenate((first[1:], [False])) & ~joined)
    at, found = at[kept], found[kept]
    return found, np.diff(np.searchsorted(at[found == 0], ends), prepend=0)


def subsequences(found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: starts of subsequences within a word, their numbers, and their weight."""
    starts = np.flatnonzero(found == 0)
    until = np.append(starts[1:], len(found))
    room = np.repeat(until, until - starts) - np.arange(len(found))
    padded = np.concatenate((found, np.zeros(SPAN + 1, np.uint8))).astype(np.int32)
    for a, b in GAPS:
        at = np.flatnonzero(room >= a + b)
        yield at, padded[at] << 12 | padded[at + a] << 6 | padded[at + a + b], DECAY ** (a + b - 2)


def word_scores(found: np.ndarray, weights: np.ndarray, constant: float) -> np.ndarray:
    """The machine's value for each word."""
    starts = np.flatnonzero(found == 0)
    if not len(starts):
        return np.zeros(0)
    values = np.zeros(len(found), np.float32)
    for at, numbers, weight in subsequences(found):
        values[at] += weight * weights[numbers]
    return np.add.reduceat(values, starts) / norms(np.diff(np.append(starts, len(found)))) + constant


def norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's vector if its subsequences are all different; ``sizes`` counts the 0."""
    return np.sqrt(1e-9 + sum(np.maximum(0, sizes + 1 - a - b) * DECAY ** (2 * (a + b - 2)) for a, b in GAPS))


def word_parts(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of some words, in the words' order: word, number, and weight in its unit vector."""
    found, _ = symbols([" ".join(words)])
    starts = np.flatnonzero(found == 0)
    of = np.cumsum(found == 0) - 1
    parts = [(of[at], numbers, np.full(len(at), weight)) for at, numbers, weight in subsequences(found)]
    rows, numbers, values = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    return rows, numbers[order], values[order] / norms(np.diff(np.append(starts, len(found))))[rows]


def vectors(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row per word over the subsequences that occur, and their numbers."""
    rows, numbers, values = word_parts(words)
    columns, place = np.unique(numbers, return_inverse=True)
    return np.bincount(rows * len(columns) + place, values, len(words) * len(columns)).reshape(len(words), -1), columns


def projected(words: Sequence[str], columns: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The words' vectors times ``onto``, which has a row for each subsequence in ``columns``."""
    out = np.zeros((len(words), onto.shape[1]), np.float32)
    for first in range(0, len(words), 500):
        rows, numbers, values = word_parts(words[first : first + 500])
        place = np.minimum(np.searchsorted(columns, numbers), len(columns) - 1)
        known = np.flatnonzero(columns[place] == numbers)
        if len(known):
            some, starts = np.unique(rows[known], return_index=True)
            parts = onto[place[known]] * values[known, None].astype(np.float32)
            out[first + some] = np.add.reduceat(parts, starts, axis=0)
    return out


def fit_linear(
    x: np.ndarray, y: np.ndarray, hinge: bool, ridge: float, weight: np.ndarray | None = None
) -> np.ndarray:
    """Weights and a constant for labels 0 and 1, by Newton's method.

    The loss is the squared hinge, or else the logistic one. ``weight`` is that of each row
    within its label; both labels count the same in all.
    """
    x, sign = np.column_stack((x, np.ones(len(x), x.dtype))), (2 * y - 1).astype(x.dtype)
    weight = np.ones(len(y)) if weight is None else weight
    share = weight * np.where(y == 1, 0.5 / max(1e-9, weight @ y), 0.5 / max(1e-9, weight @ (1 - y)))
    share = share.astype(x.dtype)
    held = np.append(np.full(x.shape[1] - 1, ridge), 1e-9)

    def loss(fitted: np.ndarray, margin: np.ndarray) -> float:
        each = np.maximum(0, 1 - margin) ** 2 if hinge else np.logaddexp(0, -margin)
        return float(share @ each + held @ fitted**2 / 2)

    now, margin = np.zeros(x.shape[1]), np.zeros(len(x), x.dtype)
    for _ in range(NEWTON_STEPS):
        chance = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
        slope, bend = (-2 * np.maximum(0, 1 - margin), 2 * (margin < 1)) if hinge else (-chance, chance * (1 - chance))
        used = np.flatnonzero(bend)
        scaled = x[used]
        scaled *= np.sqrt((share * bend)[used, None]).astype(x.dtype)
        bent = scaled.T @ scaled
        step = np.linalg.solve(bent + np.diag(held), x.T @ (share * sign * slope) + held * now)
        before, size = loss(now, margin), 1.0
        while size > 1e-4:
            after = now - size * step
            margin_after = sign * (x @ after.astype(x.dtype))
            if loss(after, margin_after) < before:
                break
            size /= 2
        else:
            break
        gain = before - loss(after, margin_after)
        now, margin = after, margin_after
        if gain < 1e-7 * before:
            break
    return now


def with_inserts(words: Sequence[str], seed: int = 11) -> list[str]:
    """Each word with a letter inserted, then each with a letter doubled."""
    chance = np.random.default_rng(seed)
    places = [chance.integers(1, len(w)) if len(w) > 1 else 1 for w in words]
    letters = [chr(97 + i) for i in chance.integers(0, 26, len(words))]
    return [w[:i] + c + w[i:] for w, i, c in zip(words, places, letters)] + [
        w[:i] + w[i - 1] + w[i:] for w, i in zip(words, places)]


def _hardest(words: DataFrame, weights: np.ndarray, constant: float, n: int) -> list[str]:
    """The ``n`` words of clean texts that a machine takes most for insults."""
    shared = words.sparkSession.sparkContext.broadcast((weights, constant))

    @F.pandas_udf("double")
    def score(part: pd.Series) -> pd.Series:
        found, n_words = symbols(part.tolist())
        scores = np.full(len(part), -np.inf)  # of what has no letter for Python
        scores[n_words == 1] = word_scores(found, *shared.value)
        return pd.Series(scores)

    return [r.word for r in words.select("word", score("word").alias("score")).orderBy(F.desc("score"), "word").limit(n).collect()]


def train_words(counts: DataFrame, toxic_texts: int, clean_texts: int) -> tuple[np.ndarray, float]:
    """Fold a machine for ``word``s that stand in so many ``toxic`` and ``clean`` texts.

    All words stay in Spark, which finds the insults, the most usual other words and in
    every round those that the machine gets most wrong; only these come to the driver.
    """
    share = toxic_texts / (toxic_texts + clean_texts)
    toxic, clean = F.col("toxic").cast("double"), F.col("clean").cast("double")
    total = toxic + clean
    part = lambda n, usual: F.when(n > 0, n * F.log(n / (total * usual))).otherwise(0.0)
    sure = 2 * (part(toxic, share) + part(clean, 1 - share))
    insult = (F.col("sure") >= SURE) & (toxic > 4 * total * share / (1 + 3 * share)) & (clean * 10 <= toxic)
    known = counts.withColumn("sure", sure)
    positives = known.where(insult).orderBy(F.desc("sure"), "word").limit(INSULTS).toPandas()
    positive, times = positives["word"].tolist(), positives["toxic"].to_numpy(float)
    others = known.where((clean > 0) & ~insult)
    common = [r.word for r in others.orderBy(F.desc("clean"), "word").limit(NEGATIVES // 2).collect()]
    nothing = np.zeros(1 << 18, np.float32), -1.0
    if not positive or not common:
        return nothing
    half = LANDMARKS // 2
    marks, columns = vectors([*positive[:half], *common[:half]])
    size, axes = np.linalg.eigh(marks @ marks.T)
    good = size > 1e-6 * size.max()
    onto = (marks.T @ (axes[:, good] / np.sqrt(size[good]))).astype(np.float32)
    insult_rows = projected([*positive, *with_inserts(positive)], columns, onto)
    # An insult weighs as much as the texts it stands in, its altered forms less.
    insult_weight = np.concatenate((times, 0.1 * times, 0.1 * times))
    any_words = [r.word for r in others.orderBy(F.xxhash64("word")).limit(NEGATIVES // 2).collect()]
    wrong = list(dict.fromkeys([*common, *any_words]))
    rows = projected(wrong, columns, onto)
    weights, constant = nothing
    for _ in range(ROUNDS):
        y = np.repeat([1.0, 0.0], [len(insult_rows), len(rows)])
        weight = np.concatenate((insult_weight, np.ones(len(rows))))
        fitted = fit_linear(np.concatenate((insult_rows, rows)), y, hinge=True, ridge=RIDGE, weight=weight)
        weights = np.zeros(1 << 18, np.float32)
        weights[columns] = onto @ fitted[:-1]
        constant = float(fitted[-1])
        held = set(wrong)
        more = [w for w in _hardest(others, weights, constant, 1_000) if w not in held]
        if not more:
            break
        wrong += more
        rows = np.concatenate((rows, projected(more, columns, onto)))
    return weights, constant


def text_features(texts: Sequence[str | None], weights: np.ndarray, constant: float) -> np.ndarray:
    """What the word scores say of each text: the best, how many are insults, and their share."""
    out, first = np.zeros((len(texts), 4)), 0
    out[:, 0] = -3
    while first < len(texts):
        part, size = [], 0
        while first + len(part) < len(texts) and size < CHUNK:
            part.append((texts[first + len(part)] or "").lower().replace("\x02", " "))
            size += len(part[-1]) + 1
        found, words = symbols(part)
        scores = word_scores(found, weights, constant)
        some = np.flatnonzero(words)
        if len(some):
            starts, n = (np.cumsum(words) - words)[some], words[some]
            above = np.add.reduceat((scores > INSULT).astype(float), starts)
            at = first + some
            out[at, 0] = np.clip(np.maximum.reduceat(scores, starts), -3, 3)
            out[at, 1] = np.log1p(above)
            out[at, 2] = np.log1p(100 * above / n)
            out[at, 3] = np.log1p(np.add.reduceat(np.maximum(scores - INSULT, 0), starts))
        first += len(part)
    return out


def learn(labelled: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id") -> Model:
    """Learn from texts labelled 1 (toxic) or 0, up to about ``TRAIN_PER_LABEL`` of each.

    The model of whole texts is fitted to a quarter of the texts, with the scores of a word
    machine that learned from the others; the final word machine learns from all.
    Without texts of both labels every text gets a score near 0.
    """
    read = labelled.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"),
                           F.col(label).cast("int").alias("label"))
    sample = labelled_sample(read, "label", TRAIN_PER_LABEL).withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)))
    # A word is what white space parts, without all that isn't a letter.
    words = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}]+", ""))
    kinds = {"toxic": F.col("label") == 1, "clean": F.col("label") == 0}
    others = {f"{name}_others": which & F.col("other") for name, which in kinds.items()}
    numbers = [F.count_if(which).alias(name) for name, which in (kinds | others).items()]
    sizes = sample.withColumn("other", F.col("part") > 0).agg(*numbers).first()
    # A word counts once behind the same word: those of a text that has many copies say no
    # more than those of a single one.
    before = F.concat(F.array(F.lit(None).cast("string")), words)
    pairs = F.zip_with(before, words, lambda b, w: F.struct(b.alias("before"), w.alias("word")))
    places = sample.select("label", "part", F.explode(pairs).alias("at"))
    counts = stable(
        places.where("at.word <> ''").groupBy("label", "at.before", "at.word").agg(F.max(F.col("part") > 0).alias("other"))
        .groupBy("word").agg(*numbers), "word-counts")
    some = counts.select("word", F.col("toxic_others").alias("toxic"), F.col("clean_others").alias("clean")).where("toxic + clean > 0")
    first = train_words(some, max(1, sizes.toxic_others), max(1, sizes.clean_others))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts.tolist(), *first)))

    rows = sample.where("part = 0").select("label", described("text").alias("x")).toPandas()
    if rows["label"].nunique() < 2 or not first[0].any():
        return Model(*first, np.array([0, 0, 0, 0, -5.0]))
    whole = fit_linear(np.array(rows["x"].tolist()), rows["label"].to_numpy(float), hinge=False, ridge=TEXT_RIDGE)
    return Model(*train_words(counts, sizes.toxic, sizes.clean), whole)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Set column ``score``, the chance between 0 and 1 that the text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        weights, constant, whole = shared.value
        odds = text_features(texts.tolist(), weights, constant) @ whole[:-1] + whole[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.withColumn("score", chance(F.col(text).cast("string")))
