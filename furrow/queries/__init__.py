"""Predefined jobs over a folder of input tables. Each takes `(spark, tables)`.

`tables` is the folder path, or a `FarmData` with custom thresholds or cleaning rules.
Jobs that write tables, files or models use a new folder under `spark.checkpoint.dir` unless an
`output` folder is given. Most jobs have an accompanying `.sql` file with the equivalent DuckDB
query; the tests compare the two results.
"""
