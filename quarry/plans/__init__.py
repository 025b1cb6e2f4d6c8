"""End-to-end jobs. Each is a function ``(spark, folder) -> DataFrame`` over the tables
stored as ``{folder}/{name}.parquet``: ``trips`` (grouped-sum sweeps, counts,
coverage, export), ``hotel`` (every step of the feature job and the job itself, built
in ``hotel_features``) and ``matrix`` (matrix arithmetic on stored matrices)."""
