"""Column expressions shared by the corpus operators. All are evaluated in the JVM."""

from collections.abc import Callable, Iterable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(column: str = "text") -> Column:
    """Collapse whitespace to single spaces and trim. Returns an empty string for null."""
    return trim(regexp_replace(text_or_empty(column), r"\s{2,}|[\x09-\x0D]", " "))


def pack_passthrough_columns(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack input columns into a ``row`` struct to avoid name collisions with temporary columns."""
    passthrough_columns = [
        name for name in df.columns if name.lower() not in set(exclude)
    ]
    return struct(
        *[col("`" + name.replace("`", "``") + "`") for name in passthrough_columns]
    ).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's cumulative sum, or its inclusive scan with another associative function.

    Each pass doubles the stride between the combined elements. This takes O(n log n) steps, whereas
    appending to an accumulator would copy it n times.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        last_level = floor(log2(greatest(size(items), lit(1))))
        return aggregate(sequence(lit(0), last_level), items, scan_step)

    return let(values, scan)
