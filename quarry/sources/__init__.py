"""Readers and writers: Parquet tables, headed CSV, monthly trip files, named SQL views."""

from quarry.sources.catalog import sql_over_view
from quarry.sources.files import read_csv, read_parquet, read_table, write_csv
from quarry.sources.monthly import (
    MonthlyIngest,
    expected_months,
    ingest_monthly_files,
    month_coverage,
    monthly_file_name,
    read_monthly_files,
)

__all__ = [
    "MonthlyIngest",
    "expected_months",
    "ingest_monthly_files",
    "month_coverage",
    "monthly_file_name",
    "read_csv",
    "read_monthly_files",
    "read_parquet",
    "read_table",
    "sql_over_view",
    "write_csv",
]
