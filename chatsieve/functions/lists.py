"""Block list serialization: semicolon-delimited names, with no trimming or escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr


def split_list_items(value: str) -> Column:
    """Split a block list into the items that authors are matched against, keeping order and duplicates.

    Trailing empty items are dropped, so 'a;;b;;' is ['a', '', 'b'] and ';' is []. An empty string
    yields [''] and null yields [].
    """
    trimmed = f"trim(TRAILING ';' FROM {value})"
    return expr(f"""CASE WHEN {value} = '' THEN array('')
                 WHEN {trimmed} <> '' THEN split({trimmed}, ';')
                 ELSE array() END""")


def distinct_list_names(value: str) -> Column:
    """Return the distinct non-empty names in a block list, or [] for null."""
    return expr(f"array_distinct(array_remove(split(coalesce({value}, ''), ';'), ''))")


def serialize_list(items: str) -> Column:
    """Serialize an array of names as a semicolon-delimited string. Null items are written as 'null'."""
    return array_join(items, ";", "null")
