"""Week calendars: the ordered snapshot dates a comparison runs over.

Week-over-week logic needs each snapshot's position in its book's calendar
(weeks may be missing, so positions cannot come from date arithmetic).  The
calendar is a single row (a global aggregate) holding the sorted array of
weeks, so broadcasting it is bounded by construction: a row finds its week's
position with `array_position`, with no join on dates and no extra pass to
measure the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_row(dated: Sequence[DataFrame], date_col: str) -> DataFrame:
    """One row holding the sorted array `weeks` of all distinct dates of the frames.

    A global aggregate yields exactly one row, so broadcasting it is bounded;
    the set is collected map-side first, so each task sends one entry per week.
    """
    frames = [df.select(F.col(date_col).alias("week")) for df in dated]
    weeks = frames[0]
    for df in frames[1:]:
        weeks = weeks.unionByName(df)
    dated_rows = weeks.where(F.col("week").isNotNull())
    return F.broadcast(dated_rows.agg(F.array_sort(F.collect_set("week")).alias("weeks")))


def book_calendar_rows(dated: Sequence[DataFrame], date_col: str = "snapshot_date") -> DataFrame:
    """One row per book holding its sorted array `weeks`; inputs carry a literal `book` column.

    There are as many rows as books, so the broadcast is bounded.
    """
    frames = [df.select("book", F.col(date_col).alias("week")) for df in dated]
    weeks = frames[0]
    for df in frames[1:]:
        weeks = weeks.unionByName(df)
    dated_rows = weeks.where(F.col("week").isNotNull())
    return F.broadcast(dated_rows.groupBy("book").agg(F.array_sort(F.collect_set("week")).alias("weeks")))


def week_index(date_col, weeks_col="weeks"):
    """0-based position of a date in the sorted calendar array (-1 when absent)."""
    return (F.array_position(F.col(weeks_col), date_col) - 1).cast("int")


def week_at(index_col, weeks_col="weeks"):
    """Date at a 0-based calendar position (null beyond the calendar)."""
    return F.try_element_at(F.col(weeks_col), (index_col + 1).cast("int"))


def weeks_without(keys: DataFrame, key_col: str, present: DataFrame, present_week_col: str,
                  calendar: DataFrame) -> DataFrame:
    """For every key, each calendar week in which the key is absent from `present`.

    `keys` has one row per key (further columns are carried along); `present`
    lists (key, week) occurrences.  Each key's present weeks are collected (at
    most one entry per week) and subtracted from the calendar, so no
    (week, key) pair is generated only to be removed again.  Keys compare
    null-safely.  Output: the columns of `keys` plus `week`.
    """
    seen = present.groupBy(F.col(key_col).alias("_key")).agg(
        F.collect_set(present_week_col).alias("_present")
    )
    joined = keys.join(seen, keys[key_col].eqNullSafe(seen["_key"]), "left").drop("_key")
    with_calendar = joined.crossJoin(calendar)
    missing = F.array_except(F.col("weeks"), F.coalesce(F.col("_present"), F.array().cast("array<date>")))
    return with_calendar.select(*keys.columns, F.explode(missing).alias("week"))


def every_week(keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each key in every calendar week.

    The calendar is a single broadcast row, so joining it attaches the week
    array to every key without pairing rows of two tables; the explode then
    yields exactly the output rows, one per key and week.
    """
    return keys.crossJoin(calendar).select(*keys.columns, F.explode("weeks").alias("week"))
