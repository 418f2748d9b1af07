"""Tests for built-in jobs that persist their tables and checkpoints across runs."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from chatsieve.concurrency import run_concurrently
from chatsieve.plans import workspace
from chatsieve.schemas import POSITION_COLUMNS
from chatsieve.sources.tables import SCHEMAS
from chatsieve.sources.topics import OUTPUT_TOPIC, FolderTopic
from chatsieve.sources.versioned import VersionedTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import make_arrow_table, at, collect_multiset, collect_rows
from tests.support.runs import JOBS, run_sql


def run_jobs(spark, job_names, data_dir, base_dir):
    """Run jobs concurrently, each in its own work directory, and return the results by job name."""
    tasks = (
        partial(JOBS[name].run, spark, str(data_dir), str(base_dir / name))
        for name in job_names
    )
    return dict(zip(job_names, run_concurrently(*tasks)))


def add_files(base_dir, file_number, tables):
    """Add one Parquet file to each of the given tables under `base_dir/data`."""
    for name, table_rows in tables.items():
        table_dir = base_dir / "data" / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_rows, SCHEMAS[name]),
            table_dir / f"{file_number}.parquet",
        )


def read_output_log(spark, work_dir):
    return FolderTopic(spark, work_dir / OUTPUT_TOPIC, OUTPUT_TOPIC).read()


@pytest.mark.parametrize(
    ("growing", "names"),
    [
        ("message_topic", ["moderate_topic_stream", "stream_archive_messages"]),
        ("block_topic", ["maintain_block_table", "stream_blocker_counts"]),
        (
            "messages",
            [
                "moderate_messages",
                "stream_hourly_verdicts",
                "stream_conversation_sessions",
            ],
        ),
    ],
)
def test_second_run_processes_new_input(spark, folders, tmp_path, growing, names):
    tables = generate_edge_case_tables()
    add_files(tmp_path, 1, tables | {growing: tables[growing][::2]})
    run_jobs(spark, names, tmp_path / "data", tmp_path)
    add_files(tmp_path, 2, {growing: tables[growing][1::2]})
    for name, result_df in run_jobs(spark, names, tmp_path / "data", tmp_path).items():
        assert collect_multiset(result_df) == collect_multiset(
            run_sql(name, folders["awkward"])
        )


def test_incremental_output_logs_match_fresh_run_and_reruns_are_idempotent(
    spark, folders, tmp_path
):
    job_names = ["run_moderation_service", "write_filtered", "replay_quarantine"]
    incremental_tables = ("messages", "message_topic")
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    add_files(
        tmp_path, 1, tables | {name: tables[name][::2] for name in incremental_tables}
    )
    run_jobs(spark, job_names, data_dir, tmp_path)
    add_files(tmp_path, 2, {name: tables[name][1::2] for name in incremental_tables})
    run_jobs(spark, job_names, data_dir, tmp_path / "fresh")
    for _ in ("second", "third"):
        for name, result_df in run_jobs(spark, job_names, data_dir, tmp_path).items():
            assert collect_multiset(result_df) == collect_multiset(
                run_sql(name, folders["awkward"])
            )
            incremental_df, fresh_df = (
                read_output_log(spark, base_dir / name)
                for base_dir in (tmp_path, tmp_path / "fresh")
            )
            # Ignore offsets, including those of the service's own message log: they depend on how input was batched.
            offset_columns = (
                ["log_offset", "source_offset"]
                if name == "run_moderation_service"
                else ["log_offset"]
            )
            assert collect_multiset(
                incremental_df.drop(*offset_columns)
            ) == collect_multiset(fresh_df.drop(*offset_columns))
    quarantine_df = VersionedTable(
        spark, tmp_path / "write_filtered" / "quarantine"
    ).read()
    expected_df = run_sql("replay_quarantine", folders["awkward"])
    assert collect_multiset(
        quarantine_df, *POSITION_COLUMNS, "status"
    ) == collect_multiset(expected_df, *POSITION_COLUMNS, "status")
    assert set(collect_rows(quarantine_df.drop("status"))) <= set(
        tables["message_topic"]
    )


def test_service_applies_new_requests_and_ignores_stale_block_lists(spark, tmp_path):
    def run_service(run_number, block_requests, word_requests):
        message_rows = [
            (10 * run_number + i, at(0), 0, author, "darn junk", "r")
            for i, author in enumerate("abc")
        ]
        add_files(
            tmp_path,
            run_number,
            {
                "messages": message_rows,
                "block_requests": block_requests,
                "word_requests": word_requests,
            },
        )
        (result_df,) = run_jobs(
            spark, ["run_moderation_service"], tmp_path / "data", tmp_path
        ).values()
        return sorted(
            collect_rows(
                result_df.filter(f"seq >= {10 * run_number}"), "author", "message"
            )
        )

    assert run_service(1, [(5, at(0), "r", ["a"])], [(1, at(0), "darn")]) == [
        ("b", "* junk"),
        ("c", "* junk"),
    ]
    assert run_service(2, [(4, at(0), "r", ["b"])], [(0, at(0), "junk")]) == [
        ("b", "* *"),
        ("c", "* *"),
    ]
    assert run_service(3, [(6, at(0), "r", ["c"])], []) == [("a", "* *"), ("b", "* *")]


def test_directory_input_is_streamed_without_copying(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "Replay", None)
    add_files(tmp_path, 1, generate_edge_case_tables())
    result_df = JOBS["maintain_word_table"].run(spark, str(tmp_path / "data"))
    assert collect_multiset(result_df) == collect_multiset(
        run_sql("maintain_word_table", folders["awkward"])
    )


def test_rerun_on_unchanged_input_is_idempotent(spark, folders, tmp_path):
    job_names = [
        "merge_block_updates",
        "import_words_and_mask",
        "remoderate_delivered",
        "moderate_stream_strict",
    ]
    run_jobs(spark, job_names, folders["awkward"], tmp_path)
    first_run_output = collect_multiset(
        read_output_log(spark, tmp_path / "moderate_stream_strict")
    )
    merged_df, imported_df, corrected_df, halts_df = run_jobs(
        spark, job_names, folders["awkward"], tmp_path
    ).values()
    assert set(collect_rows(merged_df, "effect")) == {("unchanged",)}
    assert imported_df.isEmpty()
    assert corrected_df.isEmpty()
    assert collect_multiset(halts_df) == collect_multiset(
        run_sql("moderate_stream_strict", folders["awkward"])
    )
    assert (
        collect_multiset(read_output_log(spark, tmp_path / "moderate_stream_strict"))
        == first_run_output
    )
