"""Helpers for running the built-in jobs and their reference SQL against a folder of tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from chatsieve.plans.catalog import jobs
from chatsieve.sources.tables import SCHEMAS

JOBS = jobs()


def run_sql(job_name: str, folder: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(JOBS[job_name].sql).to_arrow_table()


class JobResultCache:
    """Caches job results by job and folder. Small jobs mostly wait, so several run concurrently."""

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor):
        self._spark = spark
        self._pool = pool
        self._runs: dict[tuple[str, str], Future] = {}

    def start(self, job_name: str, folder: str) -> Future:
        if (job_name, folder) not in self._runs:
            self._runs[job_name, folder] = self._pool.submit(
                self._run, job_name, folder
            )
        return self._runs[job_name, folder]

    def _run(self, job_name: str, folder: str) -> pa.Table:
        return JOBS[job_name].run(self._spark, folder).toArrow()
