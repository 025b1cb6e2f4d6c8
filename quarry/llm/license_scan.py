"""Find license notices in documents by an exact set-similarity join with templates.

A notice counts as found where a stretch of text holds at least ``CONTAINED`` of a
template's distinct words. The words of all templates are ordered by how often they occur
in the corpus, rarest first. A stretch that holds enough of a template's words must hold
one of its rarest few (the prefix), so only these are looked up, and around each one only
words that come later in the order are counted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stable

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of usual license notices.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
CONTAINED = 0.85

#: What parts words: every ASCII character but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def prefix_index(templates: Sequence[tuple[str, str]], counts: Mapping[str, int], contained: float) -> list[tuple]:
    """For each prefix word: its template's label and length, and the words from it on."""
    rows = []
    for label, text in templates:
        words = sorted(set(text.split()), key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(contained * len(words) - 1e-9)
        for i in range(len(words) - need + 1):
            rows.append((words[i], label, len(text.split()), len(words), need, words[i:]))
    return rows


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    contained: float = CONTAINED,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document with the licenses it names.

    Words are compared with A-Z in lower case and numbered from 0. ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` are about the places where a phrase's
    words stand in a row. ``labels`` adds those of the templates found, in any order of
    words within a stretch of one and a half times the template's length. ``score`` is the
    largest share of a template's words found so, 1 for a phrase and 0 for none. ``notices``
    lists the templates' finds: label, word at which the stretch starts, and share. A null or
    empty text has no words; repeated rows give a row each.
    """
    spark = docs.sparkSession
    wanted = sorted({w for t in [*phrases, *(t for _, t in templates)] for w in t.split()})
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    body = F.lower(F.replace(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    read = docs.select(F.col(doc_id).alias("doc_id"), F.split(body, GAP).alias("words"))

    # One count per word of the templates, over the whole corpus.
    counts = {r.word: r.n for r in read.select(F.explode("words").alias("word")).where(F.col("word").isin(wanted))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    rows = prefix_index(templates, counts, contained)
    index = spark.createDataFrame(rows, "key string, label string, length int, size int, need int, rest array<string>")
    # A text without any of these words can hold neither a phrase nor enough of a template.
    rarest = {min(p.split(), key=lambda w: (counts.get(w, 0), w)) for p in phrases} | {r[0] for r in rows}
    hits = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(wanted), F.struct(w.alias("word"), i.alias("at")))),
        lambda h: h.isNotNull())
    scanned = stable(
        read.select("doc_id", F.array_remove("words", "").alias("words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
            F.when(F.arrays_overlap("words", F.array(*map(F.lit, sorted(rarest)))), hits)
            .otherwise(F.array().cast("array<struct<word: string, at: int>>")).alias("hits")), "license-words")

    # Hits are in order and a place holds one, so all that can share a stretch with a hit are
    # fewer than ``reach`` places from it. Each block of hits takes only these along, which
    # keeps the work in proportion to a text's length.
    reach = math.floor(1.5 * max((r[2] for r in rows), default=1))
    prefix = sorted({r[0] for r in rows})
    blocks = F.transform(F.sequence(F.lit(1), F.size("hits"), F.lit(reach)), lambda s: F.struct(
        F.filter(F.slice("hits", s, reach), lambda h: h["word"].isin(prefix)).alias("own"),
        F.slice("hits", F.greatest(s - reach, F.lit(1)), 3 * reach).alias("close")))
    near = (
        scanned.where(F.size("hits") > 0).select("row", F.explode(blocks).alias("block"))
        .select("row", "block.close", F.explode("block.own").alias("hit"))
        .join(F.broadcast(index), F.col("hit.word") == F.col("key"))
    )
    stretch = F.floor(1.5 * F.col("length")).cast("int")
    around = F.filter("close", lambda h: (F.abs(h["at"] - F.col("hit.at")) < stretch) & F.array_contains("rest", h["word"]))
    near = near.select("row", "label", "size", "need", stretch.alias("stretch"), F.col("hit.at").alias("at"), around.alias("around"))
    # The length filter: too few words around can't be enough in any stretch.
    near = near.where(F.size("around") >= F.col("need"))
    best = F.array_max(F.transform(
        F.filter("around", lambda a: a["at"] <= F.col("at")),
        lambda a: F.struct(
            F.size(F.array_distinct(F.transform(
                F.filter("around", lambda b: (b["at"] >= a["at"]) & (b["at"] < a["at"] + F.col("stretch"))),
                lambda b: b["word"]))).alias("n"),
            (-a["at"]).alias("start"))))
    found = (
        # Exploding what is enough computes it once; a filter would be moved down and repeat it.
        near.select("row", "label", "size", F.explode(F.filter(F.array(best), lambda b: b["n"] >= F.col("need"))).alias("best"))
        .select("row", F.struct("label", (-F.col("best.start")).alias("at"), (F.col("best.n") / F.col("size")).alias("share")).alias("notice"))
        .groupBy("row").agg(F.array_sort(F.collect_set("notice")).alias("notices"))
        .withColumnRenamed("row", "of")
    )

    def places(phrase: str):
        parts = phrase.split()

        def starts(h, i):
            here = F.lit(True)
            for k, word in enumerate(parts):
                other = F.get("hits", i + k)
                here = here & F.coalesce((other["word"] == word) & (other["at"] == h["at"] + k), F.lit(False))
            return F.when(here, F.struct(h["at"].alias("at"), F.lit(phrases[phrase]).alias("label")))

        return F.filter(F.transform("hits", starts), lambda p: p.isNotNull())

    base = F.concat(*(places(p) for p in phrases))
    none = F.array().cast("array<struct<label: string, at: int, share: double>>")
    joined = scanned.withColumn("base", base).drop("hits").join(found, F.col("row") == F.col("of"), "left").withColumn(
        "notices", F.coalesce("notices", none))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return joined.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"), F.array_max("base.at").cast("long").alias("last_word"),
        listed(F.col("base.label")).alias("base_labels"),
        listed(F.concat("base.label", "notices.label")).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
        "notices")
