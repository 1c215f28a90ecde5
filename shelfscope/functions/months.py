"""Forecast months and the rolling horizon.

Forecast rows name their month as yyyyMM text.  The review counts the forecast
from the snapshot's own month through the eleventh month after it.  The window
is computed from the first day of the snapshot month, so no day of the month
can make it empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.columns import ColumnLike, as_column

YYYYMM_TEXT = r"^[0-9]{4}(0[1-9]|1[0-2])$"

# Months in the forecast horizon, the snapshot month included.
HORIZON_MONTHS = 12


def month_id(col: ColumnLike) -> Column:
    """yyyyMM text (trimmed, month 01-12) as an integer; anything else null."""
    t = F.trim(as_column(col))
    return F.when(t.rlike(YYYYMM_TEXT), t.cast("int"))


def month_of(date_col: ColumnLike) -> Column:
    """yyyyMM integer of a date."""
    d = as_column(date_col)
    return F.year(d) * 100 + F.month(d)


def horizon_first(date_col: ColumnLike) -> Column:
    """First month of the horizon: the snapshot's own month."""
    return month_of(date_col)


def horizon_last(date_col: ColumnLike, months: int = HORIZON_MONTHS) -> Column:
    """Last month of the horizon, counted in calendar months from the month start."""
    start = F.trunc(as_column(date_col), "month")
    return month_of(F.add_months(start, months - 1))


def in_horizon(month: ColumnLike, date_col: ColumnLike, months: int = HORIZON_MONTHS) -> Column:
    """True when the yyyyMM integer lies in the snapshot's horizon (false for null)."""
    m = as_column(month)
    return F.coalesce(
        m.between(horizon_first(date_col), horizon_last(date_col, months)), F.lit(False)
    )
