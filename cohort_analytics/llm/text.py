"""Column helpers shared by the text operators: words, shingles, pattern spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used.

    Inside a lambda an outer expression may be evaluated again for every element;
    a lambda variable never is.
    """
    return F.transform(F.array(value), body)[0]


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a costly column that later filters read instead of computing it again.

    A filter is moved below a projection with a copy of the expression, but not below a
    generated column.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def as_row(df: DataFrame, **added: Column) -> DataFrame:
    """Columns ``row``, which holds all columns of ``df``, and ``added``.

    What an operator adds can then have no name that the caller's columns have; end with
    ``select("row.*")``.
    """
    return df.select(F.struct(*df.columns).alias("row"), *(c.alias(n) for n, c in added.items()))


def without(text: Column, characters: str, instead: str = "") -> Column:
    """The text with each of the characters replaced; quick where they are rare."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def words(text: Column) -> Column:
    """The words of a text, in order: runs without ASCII white space."""
    return F.array_remove(F.split(without(text, WHITE_SPACE[1:], " "), " ", -1), "")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def window_hashes(hashes: Column, size: int) -> Column:
    """One 64-bit hash for each run of ``size`` words; empty when there are fewer.

    ``hashes`` are the words' hashes and must be a bound value (see ``bind``).
    """
    return F.when(F.size(hashes) >= size, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size),
        lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size)))),
    ).otherwise(F.array().cast("array<bigint>"))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, value>>.

    Positions are code points, the end exclusive. The pieces between the matches
    give the positions, so the cost is linear in the text.
    """
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(found: Column) -> Column:
        pieces = F.transform(F.split(text, pattern, -1), lambda p: F.length(p))
        start = F.struct(F.lit(0).alias("at"), empty.alias("out"))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            end = begin + F.length(x["value"])
            span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

        steps = F.filter(F.arrays_zip(pieces.alias("gap"), found.alias("value")),
                         lambda x: x["value"].isNotNull())
        return F.aggregate(steps, start, step, lambda state: state["out"])

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, empty).otherwise(place(found)))
