"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import make_df

DOC_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "lines",
    "removed",
    "fingerprint",
    "score",
    "host",
    "words",
    "n_words",
    "key",
    "a.b",
)

_SYLLABLES = [
    "ba",
    "ko",
    "mi",
    "tes",
    "lun",
    "é",
    "ña",
    "ver",
    "dor",
    "sch",
    "ul",
    "pra",
    "zi",
    "om",
    "ßa",
]


def make_sentence(seed: int, n_words: int = 30) -> str:
    """Generate a random sentence that shares no phrase with sentences from other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return f"B{' '.join(words)}."


def make_paragraphs(seed: int, n_lines: int, n_words: int = 30) -> str:
    return "\n".join(
        make_sentence(1000 * seed + line, n_words) for line in range(n_lines)
    )


def edited(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with `word`."""
    words = text.split(" ")
    return " ".join(
        word if i in positions else original for i, original in enumerate(words)
    )


def make_edge_case_docs() -> list[tuple[int | None, str | None]]:
    """Return documents covering null, empty, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        (-(2**63), make_sentence(9000)),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\x0b\x0c"),
        (9004, "One"),
        (9005, "Two WORDS"),
        (9006, "É 😀\u00a0İ \x00 ǅ\u2028x <|endoftext|> #|&"),
        (9007, make_paragraphs(9007, 600)),
        (9008, make_sentence(9008, 20_000)),
        (9009, "ha " * 3000),
        (9010, make_sentence(9010)),
        (9010, make_sentence(9010)),
        (9011, make_sentence(9011)),
        (9011, make_sentence(9012)),
        (None, make_sentence(9013)),
        (None, None),
        (2**63 - 1, make_sentence(9000)),
    ]


def documents(spark: SparkSession, rows, schema: str = DOC_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    df = make_df(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )
