"""Chaining table-to-table functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

Stage = Callable[..., DataFrame] | tuple


def apply_stages(df: DataFrame, *stages: Stage) -> DataFrame:
    """Apply each stage in turn with ``DataFrame.transform``.

    A stage is a function of the table, or a tuple ``(function, *args)`` or
    ``(function, args_tuple, kwargs_dict)`` whose extra arguments may include other
    tables. Stages only build the plan; nothing runs until the result is used.
    """
    for stage in stages:
        fn, args, kwargs = _unpack(stage)
        df = df.transform(fn, *args, **kwargs)
    return df


def _unpack(stage: Stage) -> tuple[Callable[..., DataFrame], tuple, dict[str, Any]]:
    if callable(stage):
        return stage, (), {}
    fn, *rest = stage
    if len(rest) == 2 and isinstance(rest[0], tuple) and isinstance(rest[1], dict):
        return fn, rest[0], rest[1]
    return fn, tuple(rest), {}
