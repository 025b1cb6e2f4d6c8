"""Allow or block web pages by their address.

Known rules decide where they fit. From the pages they decide, Spark's FP-growth mines
combinations of address parts that go with one verdict; those with enough support and
confidence decide the other pages. A mined rule is found by its rarest part.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stable

#: Host and start of the path, and the verdict; a rule holds for subdomains too.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Share of the decided pages that a combination needs, and how often it must have one verdict.
SUPPORT, CONFIDENCE = 0.005, 0.8
#: Pages that a combination needs in small tables too.
LEAST_PAGES = 5
#: The verdict where no rule of either kind fits.
OTHERWISE = "allow"
#: Marks a verdict among the parts of an address; no part holds these characters.
VERDICT = "/="


def address_parts(pages: DataFrame, url: str) -> DataFrame:
    """Add ``host`` and ``path``; both are empty without a ``://``."""
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": ascii_lower, "path": F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)})


def known_rule(rules: Mapping[str, str]):
    """The longest rule that fits ``host`` and ``path``, as a column."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, path = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def common_parts(decided: DataFrame, least: int) -> DataFrame:
    """The parts of at least ``least`` addresses: ``part``, its ``item``, ``n``, ``only`` and ``says``.

    Parts that stand in exactly the same addresses are one item, named by the first of them;
    a long shared path so counts once instead of multiplying the combinations. ``only`` tells
    that all addresses with the part have the verdict ``says``.
    """
    counts = (
        decided.select("row", "verdict", F.explode("parts").alias("part")).groupBy("part")
        .agg(F.count("*").alias("n"), F.min("verdict").alias("says"), (F.min("verdict") == F.max("verdict")).alias("only"),
             F.bit_xor(F.xxhash64("row")).alias("rows"), F.bit_xor(F.xxhash64(F.lit("again"), "row")).alias("again"))
        .where(F.col("n") >= least)
    )
    together = Window.partitionBy("n", "rows", "again")
    return counts.select("part", F.min("part").over(together).alias("item"), "n", "only", "says")


def with_items(rows: DataFrame, common: DataFrame) -> DataFrame:
    """Add ``items``, those of the row's parts, and ``mixed``, those of them without a single verdict."""
    items = (
        rows.select("row", F.explode("parts").alias("part")).join(common, "part").groupBy(F.col("row").alias("_of"))
        .agg(F.collect_set("item").alias("items"), F.collect_set(F.when(~F.col("only"), F.col("item"))).alias("mixed"))
    )
    none = F.array().cast("array<string>")
    return rows.join(items, F.col("row") == F.col("_of"), "left").drop("_of").withColumns(
        {"items": F.coalesce("items", none), "mixed": F.coalesce("mixed", none)})


def mine_rules(decided: DataFrame, common: DataFrame, n_decided: int, least: int, confidence: float) -> DataFrame:
    """``parts``, items of addresses that go with a ``says`` verdict, and how reliably.

    ``decided`` has ``mixed`` and ``verdict``. A combination is left out if a part of it
    is as reliable for the same verdict. So an item that always has one verdict is a rule by
    itself and needs no mining: no combination with it could stay.
    """
    baskets = decided.select(F.array_append("mixed", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    # Half a page less than the least count, so that rounding can't raise it.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / n_decided, 1.0), minConfidence=confidence).fit(baskets)
    rules = stable(
        model.associationRules.where(F.get("consequent", F.lit(0)).startswith(VERDICT)).select(
            F.array_sort("antecedent").alias("parts"), F.substring(F.get("consequent", F.lit(0)), len(VERDICT) + 1, 99).alias("says"),
            "confidence", "support"), "url-rules")
    shorter = rules.select(F.col("parts").alias("fewer"), F.col("says").alias("same"), F.col("confidence").alias("as_sure"))
    weaker = rules.withColumn("part", F.explode("parts")).join(
        shorter.withColumn("one", F.get("fewer", F.lit(0))),
        (F.col("part") == F.col("one")) & (F.col("says") == F.col("same")) & (F.col("as_sure") >= F.col("confidence"))
        & (F.size("fewer") < F.size("parts")) & (F.size(F.array_except("fewer", "parts")) == 0), "left_semi")
    alone = common.where("only").select(
        F.array("item").alias("parts"), "says", F.lit(1.0).alias("confidence"), (F.col("n") / n_decided).alias("support")).distinct()
    return rules.join(weaker.select("parts", "says").distinct(), ["parts", "says"], "left_anti").union(alone)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    support: float = SUPPORT,
    confidence: float = CONFIDENCE,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the known ``rule`` that fits best
    or null, the ``verdict``, and ``mined``, the combination that decided instead of a rule;
    parts that occur only together are named by the first of them, and one of them is enough.

    A null address, or one without ``://``, has an empty host and path. Of several mined
    rules the most reliable one decides, then the one with more support, then the longer
    one. Pages that no rule fits get ``OTHERWISE``. Repeated rows give a row each.
    """
    read = address_parts(pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url")), "url")
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    # Host labels and words of the path; numbers stand for themselves by their length.
    in_path = F.transform(
        F.filter(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit("/"), F.when(w.rlike("^[0-9]+$"), F.concat(F.lit("#"), F.length(w))).otherwise(w)))
    parts = F.array_distinct(F.concat(F.filter(F.split("host", r"\."), lambda w: w != ""), in_path))
    rows = stable(
        read.withColumn("rule", known_rule(rules)).select(
            F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", "rule", parts.alias("parts")), "urls")
    decided = rows.where("rule is not null")
    n_decided = decided.count()
    if not n_decided:
        return rows.select("page_id", "host", "path", "rule", F.lit(OTHERWISE).alias("verdict"),
                           F.lit(None).cast("array<string>").alias("mined"))
    decided = decided.withColumn("verdict", verdict[F.col("rule")])
    least = max(LEAST_PAGES, math.ceil(support * n_decided))
    common = stable(common_parts(decided, least), "url-parts")
    mined = stable(mine_rules(with_items(decided, common), common, n_decided, least, confidence), "mined")

    # Each rule is listed under the rarest of its parts alone.
    used = mined.select(F.explode("parts").alias("part")).distinct()
    open_rows = with_items(rows.where("rule is null"), common).select("row", "items", F.explode("items").alias("part"))
    counts = open_rows.groupBy("part").agg(F.count("*").alias("n")).join(used, "part")
    index = stable(
        mined.select("*", F.explode("parts").alias("part")).join(counts, "part")
        .groupBy(F.col("parts").alias("needed"), "says", "confidence", "support")
        .agg(F.min_by("part", F.struct("n", "part")).alias("rarest")), "url-index")
    best = (
        open_rows.join(index, F.col("part") == F.col("rarest"))
        .where(F.size(F.array_except("needed", "items")) == 0)
        .groupBy(F.col("row").alias("of"))
        .agg(F.max(F.struct("confidence", "support", F.size("needed").alias("n"), "needed", "says")).alias("best"))
    )
    return rows.join(best, F.col("row") == F.col("of"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdict[F.col("rule")], "best.says", F.lit(OTHERWISE)).alias("verdict"), F.col("best.needed").alias("mined"))
