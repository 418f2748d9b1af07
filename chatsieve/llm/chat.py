r"""Convert conversations into supervised fine-tuning examples, one per assistant reply.

Each turn is formatted as `<turn>role<text>content</turn>` followed by a newline. Markers inside a role or
text, including those that already have backslashes after the `<`, are escaped by adding one backslash
there: `</turn>` becomes `<\/turn>`. This prevents content from closing its turn or injecting another,
leaves all other text unchanged, and lets `parse_turns` recover the original exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from chatsieve.operators.joins import repartition_for_fanout

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
ASSISTANT_ROLE = "assistant"

# Conversations are split into tiles of this many turns. One task generates all examples for a tile.
TURNS_PER_TILE = 32

_MARKER_LOOKAHEAD = r"(?=\\*(?:/?turn|text)>)"


def escape_markers(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape_markers(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def expand_replies(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant row of (conv_id, turn, role, text), with all earlier turns as context.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and `is_whole`, which is true if it covers
    the entire conversation. The loss applies only to the zero-based code point range [`loss_start`,
    `loss_end`): the last reply, excluding its markers. With `keep_unanswered`, a conversation that does not
    end with a reply yields one extra, complete example with an empty loss span, so no turn is dropped.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. A null role or text is
    treated as empty, duplicate rows count as separate turns, and rows with a null `conv_id` form a single
    conversation. Other columns are ignored. Each example includes its full context, so a conversation must
    fit in one row. Output size is quadratic in conversation length, so long conversations are spread
    across multiple tasks.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    conversations = turns.groupBy("conv_id").agg(
        transform(sorted_turns, _format_turn).alias("turns")
    )
    tiles = conversations.selectExpr(
        "*",
        "size(turns) AS total",
        f"explode(sequence(1, size(turns), {TURNS_PER_TILE})) AS first",
    ).withColumn("turns", F.slice("turns", 1, col("first") + TURNS_PER_TILE - 1))
    tiles = tiles.filter("first = 1").union(
        repartition_for_fanout(tiles.filter("first > 1"), "conv_id", "first")
    )
    return (
        tiles.selectExpr("*", "explode(sequence(first, size(turns))) AS n_turns")
        .selectExpr(
            "*",
            "n_turns = total AS is_whole",
            "turns[n_turns - 1].reply_chars AS reply_chars",
        )
        .filter(isnotnull("reply_chars") | col("is_whole") & lit(keep_unanswered))
        .selectExpr("*", "array_join(slice(turns.written, 1, n_turns), '') AS text")
        .selectExpr("*", f"bigint(length(text) - {len(END)}) AS loss_end")
        .selectExpr(
            "conv_id",
            "bigint(n_turns) AS n_turns",
            "is_whole",
            "text",
            "loss_end - coalesce(reply_chars, 0) AS loss_start",
            "loss_end",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT, 1), lit(len(TURN) + 1))
        return struct(
            unescape_markers(role).alias("role"),
            unescape_markers(substring_index(turn, TEXT, -1)).alias("text"),
        )

    return transform(array_remove(split(text, END), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute checksums for reconciling examples built with `keep_unanswered` against their conversations.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256` over each turn's role and text, both
    newline-terminated; `loss_chars` and `loss_sha256` over all loss spans in order; and `formatted_chars`.
    """
    start = col("loss_start")
    end = col("loss_end")
    parsed = examples.select(
        "conv_id",
        struct(
            "n_turns",
            unescape_markers(substr("text", start + 1, end - start)).alias("text"),
        ).alias("reply"),
        length("text").alias("chars"),
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
    )
    transcript = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(transcript, 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def _format_turn(turn: Column) -> Column:
    """Return the formatted turn (`written`) and, for assistant turns, the escaped text length (`reply_chars`)."""
    text = escape_markers(turn["text"])
    return struct(
        concat(
            lit(TURN), escape_markers(turn["role"]), lit(TEXT), text, lit(END)
        ).alias("written"),
        when(turn["role"] == ASSISTANT_ROLE, length(text)).alias("reply_chars"),
    )
