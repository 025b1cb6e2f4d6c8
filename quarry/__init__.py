"""quarry: feature engineering and bulk aggregation on large tables, as Spark DataFrame jobs.

Subpackages:

* ``sources``   – Parquet, CSV and monthly-file readers, CSV export, SQL over named views.
* ``functions`` – column expressions (labels, missing-cell counts, seeded uniform draws).
* ``operators`` – table operators: global numbering, bootstrap sampling, exact order
  statistics, outlier cleaning, per-key lookups and encoders, grouped-sum sweeps, matrices.
* ``plans``     – end-to-end jobs over the trip, hotel-search and matrix tables.
* ``streaming`` – incremental ingest of monthly trip files as they land.
"""

__version__ = "0.1.0"
