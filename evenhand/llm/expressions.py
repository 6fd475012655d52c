"""Column expressions over texts and arrays, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.expressions import quoted, unique_column_name

# A word is a run of anything but ASCII white space, which is also where ``bytes.split`` cuts.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """A caller's column, whatever characters its name holds."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """The number of words of a text."""
    return F.size(split_words(text)).cast("long")


def row_key(id_col: str, text_col: str) -> Column:
    """A join key that tells documents apart even where ids are null or repeat."""
    return F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("content"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once for all its uses in ``body``.

    An expression that is written into an array lambda is otherwise evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Adds each field of a struct as a column, replacing any column of the same name.

    The struct passes through a generator, which keeps the optimiser from copying its formula into
    every filter and column that uses a field.
    """
    name = unique_column_name("record", df)
    packed = df.withColumn(name, record).withColumn(name, F.explode(F.array(name)))
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so a plain fold would take quadratic time. Folding blocks of
    the square root of the length, and then their totals, takes the power 1.5.
    """

    def fold(items: Column, count: Column, opening: Column) -> Column:
        return F.aggregate(
            F.slice(items, 1, count), opening, lambda a, b: combine(a, b)
        )

    def cut(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        numbers = F.sequence(F.lit(0), width)
        return F.transform(
            numbers, lambda number: F.slice(items, number * width + 1, width)
        )

    def within(block: Column, opening: Column) -> Column:
        return let(
            opening,
            lambda base: F.transform(block, lambda _, i: fold(block, i + 1, base)),
        )

    def chain(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: fold(block, F.size(block), F.lit(0))),
            lambda totals: F.transform(
                blocks, lambda b, i: within(b, fold(totals, i, F.lit(0)))
            ),
        )

    return F.flatten(let(let(values, cut), chain))
