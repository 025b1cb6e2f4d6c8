"""Incremental ingest of monthly trip files."""

from quarry.streaming.monthly import monthly_file_stream, start_monthly_ingest

__all__ = ["monthly_file_stream", "start_monthly_ingest"]
