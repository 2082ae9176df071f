"""Level, rating and status vocabularies and the column expressions over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English reading levels, lowest first; the ordinal is the list index (0-4).
ENGLISH_LEVELS = ["letter", "word", "sentence", "story", "advanced"]
# Math levels, lowest first; the ordinal is the list index (0-4).
MATH_LEVELS = ["pre_number", "number_recognition", "basic_operations", "advanced_operations",
               "syllabus_aligned"]
# Session ratings, worst first; numeric form 1-3.
RATINGS = ["struggling", "okay", "nailed_it"]
RSVP_STATUSES = ["pending", "confirmed", "declined"]
RISK_LEVELS = ["low", "medium", "high"]
WISHLIST_STATUSES = ["open", "funded", "used"]
ROLES = ["coordinator", "volunteer", "donor"]


def _array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def level_ordinal(col: Column | str, levels: list[str], unknown: int | None = 0) -> Column:
    """Exact-match position of a level in ``levels`` (0-based); ``unknown`` otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(_array(levels), c)
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(
        F.lit(unknown).cast("int"))


def level_name(ordinal: Column | str, levels: list[str]) -> Column:
    """Level name for an ordinal; null when the ordinal is null or out of range."""
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return F.try_element_at(_array(levels), (o + 1).cast("int"))


def level_label(name: Column) -> Column:
    """Display label: underscores to spaces, first letter upper-case."""
    spaced = F.regexp_replace(name, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 20))


def rating_num(col: Column | str, unknown: int | None = None) -> Column:
    """1/2/3 for exactly struggling/okay/nailed_it; ``unknown`` for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c == "struggling", F.lit(1))
            .when(c == "okay", F.lit(2))
            .when(c == "nailed_it", F.lit(3))
            .otherwise(F.lit(unknown).cast("int"))).cast("int")
