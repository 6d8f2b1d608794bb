"""Named reports and jobs over a taxi data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

See `data_folder` for the folder layout. Each run writes to a new scratch folder on shared storage; call the
functions in `tripflow.jobs` and `tripflow.streaming` to keep the output. Each `<topic>_sql` module contains DuckDB
reference SQL for that topic's queries, and the tests compare the results of the two implementations.
"""
