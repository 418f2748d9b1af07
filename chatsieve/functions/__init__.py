"""Column expressions shared by the operators. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: `df.agg(*named_exprs(n="count(*)"))`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def once(column: Column) -> Column:
    """Wrap `column` so that it is evaluated only once per row, however the result is used.

    Predicate pushdown inlines an expression into every filter that references its column. Spark does not
    push such filters through a generator, so a single-element `explode` avoids repeating a parse or search.
    """
    return explode(array(column))
