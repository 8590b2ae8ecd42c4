"""End-to-end jobs over a data directory: each takes `(spark, data_dir)`, reads its tables and returns a DataFrame.

`data_dir` holds the tables as `<name>.parquet`. For plans that read only the catalogue, it may also be a store.
Plans that write accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
