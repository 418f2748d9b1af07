"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from chatsieve.analytics.users import build_inboxes
from chatsieve.operators.blocking import mark_blocked
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import judge, moderate, moderate_as_of
from chatsieve.operators.records import standardize_records
from chatsieve.operators.rules import rule_table
from chatsieve.sources.tables import Tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark, folders):
    """Return the stored tables in a session with automatic broadcast joins disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Tables(session, folders["stored"])


@pytest.mark.parametrize("operator", [moderate, moderate_as_of, judge])
def test_block_lists_are_never_forced_to_broadcast(large, operator):
    plan = get_executed_plan(operator(*large.archive()))
    assert not re.search("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)
    assert plan.count("ArrowEvalPython") == 1
    assert (
        "PushedFilters: [IsNotNull(author), IsNotNull(message), IsNotNull(recipient)]"
        in plan
    )


def test_masking_does_not_shuffle(large):
    assert "Exchange" not in get_executed_plan(
        mask_words(large["messages"], rule_table(large["word_log"]))
    )


def test_json_is_parsed_once_even_when_filtered(large):
    assert (
        get_executed_plan(standardize_records(large["message_topic"])).count(
            "from_json"
        )
        == 1
    )


def test_inbox_limit_is_applied_before_shuffle(large):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_executed_plan(build_inboxes(*large.archive())),
    )


def test_skew_join_is_optimized_even_when_grouping_by_join_key(large):
    for name, value in {
        "forceOptimizeSkewedJoin": "false",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }.items():
        large.spark.conf.set(f"spark.sql.adaptive.{name}", value)
    skewed_user_expr = "string(if(id % 50 = 0, id, 0))"
    messages_df = large.spark.range(0, 100_000, 1, 8).selectExpr(
        "xxhash64(id) AS id",
        f"{skewed_user_expr} AS author",
        f"{skewed_user_expr} AS recipient",
    )
    flagged_df = mark_blocked(messages_df, rule_table(large["block_log"]))
    grouped_df = flagged_df.groupBy("recipient", "author", "blocked").max()
    grouped_df.collect()
    assert "skew=true" in get_executed_plan(grouped_df)
