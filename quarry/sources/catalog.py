"""SQL over tables registered under a name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` over it, lazily.

    The SQL text goes through the same analyzer and optimizer as DataFrame code, so
    filters and column choices in it reach the underlying scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
