"""Bootstrap sampling: exactly ``n`` draws with replacement under a seed.

The keys of the input are numbered 0..N-1 once, in the order of their hashes. The draws are
``spark.range(n)``; draw ``d`` picks number ``hash(seed, d) mod N``. Draws and numbered keys
are joined first, both narrow, and the rows are fetched by key afterwards: whole rows are
shuffled once, to more tasks the more draws there are. No row of the input is copied through the driver, and a row drawn many times
only repeats on the draw side. ``n`` may exceed ``N``. The result depends on the seed and
the input only, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import pick_index
from quarry.operators.numbering import number_rows_by_key
from quarry.session import dealt


class BootstrapSampler:
    """Numbers the input's unique keys once; ``sample`` then draws any size under any seed."""

    def __init__(self, df: DataFrame, key: str = "row_id"):
        self.rows, self.key = df, key
        self.numbered, self.n_rows = number_rows_by_key(df.select(key), key, "_pick")

    def _fetch(self, draws: DataFrame, names: list[str], n: int) -> DataFrame:
        """The rows that the numbers of ``n`` draws stand for."""
        size = max(n, self.n_rows)
        numbers = dealt(draws, size, "_pick").join(dealt(self.numbered, size, "_pick"), "_pick")
        keys = dealt(numbers.select(*names, F.col(self.key).alias("_key")), size, "_key")
        return keys.join(dealt(self.rows, size, self.key), F.col("_key") == F.col(self.key)).select(*names, *self.rows.columns)

    def sample(self, n: int, seed: int, draw_col: str = "draw_id") -> DataFrame:
        """``n`` rows drawn with replacement, numbered ``draw_col`` 0..n-1."""
        draws = self.rows.sparkSession.range(0, int(n) if self.n_rows else 0).select(
            F.col("id").alias(draw_col), pick_index(seed, F.col("id"), max(1, self.n_rows)).alias("_pick"))
        return self._fetch(draws, [draw_col], int(n))

    def sample_many(self, n: int, seeds: list[int], draw_col: str = "draw_id", seed_col: str = "replicate") -> DataFrame:
        """One sample of ``n`` draws per seed, in one join, tagged with its seed.

        The rows tagged ``s`` equal ``sample(n, s)``; the input is read and shuffled once
        for all seeds.
        """
        n, seeds = int(n), [int(s) for s in seeds]
        seed_of = F.get(F.lit(seeds or [0]).cast("array<bigint>"), (F.col("id") / max(1, n)).cast("int"))
        draws = self.rows.sparkSession.range(0, n * len(seeds) if self.n_rows else 0).select(
            seed_of.alias(seed_col), (F.col("id") % max(1, n)).alias(draw_col))
        draws = draws.withColumn("_pick", pick_index(F.col(seed_col), F.col(draw_col), max(1, self.n_rows)))
        return self._fetch(draws, [seed_col, draw_col], n * len(seeds))


def bootstrap_sample(df: DataFrame, n: int, seed: int, key: str = "row_id", draw_col: str = "draw_id") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, numbered ``draw_col`` 0..n-1."""
    return BootstrapSampler(df, key).sample(n, seed, draw_col)
