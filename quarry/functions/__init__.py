"""Column expressions: labels, missing-cell counts, seeded uniform draws."""

from quarry.functions.columns import (
    is_missing,
    leave_one_out_mean,
    missing_cells,
    nan_as_null,
    pick_index,
    relevance,
    uniform,
)

__all__ = [
    "is_missing",
    "leave_one_out_mean",
    "missing_cells",
    "nan_as_null",
    "pick_index",
    "relevance",
    "uniform",
]
