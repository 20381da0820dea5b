"""End-to-end jobs over a data folder holding the named input tables.

Each job function takes ``(spark, data_dir)``: ``data_dir`` is the folder that
holds the input tables as ``<name>.parquet``.  It returns the job's result as
a DataFrame; jobs with side effects (tables, checkpoints, cells) perform them
before returning the result read back from the target.
"""
