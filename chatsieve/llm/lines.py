"""Splits documents into lines and reassembles them, with native Spark functions only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, split


def split_lines(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per `line`, with a zero-based `line_no`. An empty text yields one empty line."""
    return texts.select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    ).drop("text")


def remove_lines(packed_rows: DataFrame) -> DataFrame:
    """Add a `kept_text` column containing `row.text` without the lines whose numbers are in `removed`.

    If `removed` is null, the text is unchanged, even if it is null. The array of lines is bound to a lambda
    variable so that the text is split only once wherever Spark inlines the expression.
    """
    kept_lines_sql = "transform(array_except(sequence(0, size(parts) - 1), removed), number -> parts[number])"
    kept_text_sql = rf"transform(array(split(row.text, '\n')), parts -> array_join({kept_lines_sql}, '\n'))[0]"
    return packed_rows.withColumn(
        "kept_text", expr(f"if(removed IS NULL, row.text, {kept_text_sql})")
    )
