"""Process a backlog of raw message records in bounded steps and record each step in a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chatsieve.concurrency import run_concurrently
from chatsieve.errors import (
    BAD_RECORD_TEMPLATE,
    BadRecordError,
    OnError,
    validate_on_error,
)
from chatsieve.functions import named_exprs
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.ordering import with_row_number
from chatsieve.operators.publishing import write_filtered
from chatsieve.operators.records import (
    get_bad_records,
    decode_messages,
    deduplicate_records,
    get_first_bad_records,
)
from chatsieve.operators.repair import exclude_processed_records
from chatsieve.schemas import POSITION_COLUMNS
from chatsieve.sources.scratch import materialize, new_scratch_path, scratch_step
from chatsieve.sources.topics import RETRIES, Topic
from chatsieve.sources.versioned import BatchId, TieredTable, VersionedTable
from chatsieve.streaming.moderation import LiveRuleModerator
from chatsieve.streaming.rule_tables import StoredRules

LEDGER = """step_no int, log_partition int, first_offset bigint, last_offset bigint, n_rejected bigint,
            n_blocked bigint, n_delivered bigint, n_masked bigint, n_waiting bigint"""

_ASSIGNED = "log_partition int, log_offset bigint, step_no int"
_WRITER = "backlog"


class BacklogProcessor:
    """Moderates a message log into `sink`, processing the next records from every log partition at each step.

    Step assignments are persisted before a step starts, and its ledger rows are committed last. After a
    failure, only the incomplete step is replayed, with the same records and rules even if the logs have grown,
    and a `FolderTopic` sink receives its output exactly once. Failed writes are retried up to `retries` times.
    """

    def __init__(
        self,
        blocks: StoredRules,
        words: StoredRules,
        sink: Topic,
        quarantine: VersionedTable,
        progress: str,
        on_error: OnError = "quarantine",
        retries: int = RETRIES,
    ):
        validate_on_error(on_error)
        self._spark = blocks.spark
        self._rules = LiveRuleModerator(blocks, words, progress)
        self._sink = sink
        self._quarantine = quarantine
        self._strict = on_error == "fail"
        self._assigned = TieredTable(
            self._spark, f"{progress}/steps", _ASSIGNED, retries=retries
        )
        self._ledger = TieredTable(
            self._spark, f"{progress}/ledger", LEDGER, retries=retries
        )

    def drain(
        self, records: DataFrame, records_per_step: int, max_steps: int | None = None
    ) -> DataFrame:
        """Process pending records, up to `records_per_step` per partition in each step, and return the ledger.

        Records remaining after `max_steps` are left for the next call. With `on_error="fail"`, a step that
        contains a bad record raises an error and delivers nothing.
        """
        if records_per_step < 1:
            raise ValueError("a step has to take at least one record")
        self._sink.create()
        last_completed_step = self._ledger.last_batch(_WRITER) or 0
        with scratch_step(self._spark):
            self._assign_steps(records, records_per_step)
            pending = self._assigned.read().filter(col("step_no") > last_completed_step)
            offset_ranges = materialize(_summarize_step_offsets(pending), "extents")
            # Stage the records once, partitioned by step, to avoid a full log scan in every step.
            staging_path = new_scratch_path(self._spark, "backlog")
            pending_records = join_skewed(
                records, pending, POSITION_COLUMNS
            ).repartitionByRange("step_no", *POSITION_COLUMNS)
            deduplicate_records(pending_records).write.parquet(
                staging_path, partitionBy="step_no"
            )
            for step_no in range(
                last_completed_step + 1, _get_last_step(offset_ranges) + 1
            )[:max_steps]:
                step_df = self._spark.read.schema(records.schema).parquet(
                    f"{staging_path}/step_no={step_no}"
                )
                with scratch_step(self._spark):
                    self._take(
                        step_df,
                        offset_ranges.filter(col("step_no") == step_no),
                        BatchId(_WRITER, step_no),
                    )
        return self._ledger.read()

    def _assign_steps(self, records: DataFrame, records_per_step: int) -> None:
        """Assign new records to steps. Rows are numbered by range, so no task sorts an entire log partition."""
        unassigned = with_row_number(
            exclude_processed_records(
                records.select(*POSITION_COLUMNS).distinct(), self._assigned
            ),
            POSITION_COLUMNS,
            "number",
        )
        partition_starts = unassigned.groupBy("log_partition").agg(
            F.min("number").alias("start")
        )
        step_expr = f"int({_get_last_step(self._assigned.read()) + 1} + (number - start) div {records_per_step}) AS step_no"
        self._assigned.append(
            join_skewed(unassigned, partition_starts, ["log_partition"]).selectExpr(
                *POSITION_COLUMNS, step_expr
            )
        )

    def _take(
        self, records: DataFrame, offset_ranges: DataFrame, batch: BatchId
    ) -> None:
        raw_if_invalid = expr("if(status = 'ok', NULL, record_value)")
        decoded = materialize(
            decode_messages(records).withColumn("record_value", raw_if_invalid),
            "decoded",
        )
        if self._strict and (
            bad_records := sorted(get_first_bad_records(decoded).collect())
        ):
            raise BadRecordError(
                "; ".join(BAD_RECORD_TEMPLATE % record for record in bad_records)
            )
        valid_df = decoded.filter("status = 'ok'").withColumn("sent", col("message"))
        delivered = self._rules.moderate(valid_df, batch).withColumn(
            "is_masked", expr("message <> sent")
        )
        delivered = materialize(delivered.drop("sent"), "delivered")
        run_concurrently(
            lambda: write_filtered(delivered, self._sink, batch),
            lambda: self._quarantine.append(get_bad_records(decoded), batch),
        )
        self._ledger.append(_ledger_rows(offset_ranges, valid_df, delivered), batch)


def _get_last_step(df: DataFrame) -> int:
    return df.selectExpr("coalesce(max(step_no), 0)").first()[0]


def _summarize_step_offsets(assignments: DataFrame) -> DataFrame:
    """Return the offset range, record count and remaining backlog (n_waiting) per step and log partition."""
    window_spec = "PARTITION BY log_partition ORDER BY step_no DESC"
    return (
        assignments.groupBy("step_no", "log_partition")
        .agg(
            *named_exprs(
                first_offset="min(log_offset)",
                last_offset="max(log_offset)",
                n_records="count(*)",
            )
        )
        .withColumn(
            "n_waiting", expr(f"sum(n_records) OVER ({window_spec}) - n_records")
        )
    )


def _ledger_rows(
    offset_ranges: DataFrame, good: DataFrame, delivered: DataFrame
) -> DataFrame:
    valid_counts = good.groupBy("log_partition").agg(*named_exprs(n_good="count(*)"))
    delivered_counts = delivered.groupBy("log_partition").agg(
        *named_exprs(n_delivered="count(*)", n_masked="count_if(is_masked)")
    )
    counts = (
        offset_ranges.join(valid_counts, "log_partition", "left")
        .join(delivered_counts, "log_partition", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "step_no",
        "log_partition",
        "first_offset",
        "last_offset",
        "n_records - n_good AS n_rejected",
        "n_good - n_delivered AS n_blocked",
        "n_delivered",
        "n_masked",
        "n_waiting",
    )
