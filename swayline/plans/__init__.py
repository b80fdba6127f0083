"""End-to-end jobs. Every public function in these modules is a job that returns a DataFrame.

Most take ``(spark, data_dir)``, where ``data_dir`` is the directory of the Parquet tables. Jobs
that write files also take their own ``work_dir``, which defaults to a temporary directory that
lasts for the application's lifetime. Where a job's result can be expressed in SQL, a DuckDB
reference query is defined next to it, and the tests compare the two.
"""
