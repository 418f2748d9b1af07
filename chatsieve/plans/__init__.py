"""Built-in jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that persist tables, logs or progress state also take a `work_dir` to store them in; see `Workspace`.

Where a job can be expressed in DuckDB SQL, the query is defined next to it as `<JOB>_SQL`. It is an
independent reference implementation, and the tests compare the two results.
"""
