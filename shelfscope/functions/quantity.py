"""The quantity rule: how a text cell becomes a number.

Spreadsheet extracts carry every quantity as text: '12', ' 30  ', '-3', '0.0',
but also '', 'NaN', 'n/a', '#N/A', '1,250' and null.  A quantity is the text
with surrounding white space removed, read as a plain decimal number; anything
else is null.  A number too large for the exact type counts as the largest that it
holds, with its sign: it neither ends the run nor drops out of the lists.  Values
are read as exact decimals so that sums do not depend on the order rows reach an
aggregate (floating-point totals can land either side of zero for balances that
net to nothing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfscope.functions.columns import ColumnLike, as_column

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Exact type quantities are read as.  Six digits are left free, so that adding columns and
# summing rows keeps all ten decimals.
QUANTITY_TYPE = DecimalType(32, 10)
LARGEST = "9" * 22

WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"


def trimmed_cell(c: Column) -> Column:
    """The cell's text without white space around it."""
    return F.trim(c.cast("string"), F.lit(WHITE_SPACE))


def is_readable(col: ColumnLike) -> Column:
    """True when the cell is non-null and its trimmed text is a decimal number."""
    return F.coalesce(trimmed_cell(as_column(col)).rlike(DECIMAL_TEXT), F.lit(False))


def quantity(col: ColumnLike) -> Column:
    """Exact decimal value of a text cell, or null when it is not decimal text.

    Typed numeric columns pass through as decimals (NaN becomes null).
    """
    c = as_column(col)
    typed = F.typeof(c).isin("double", "float")
    finite = ~F.isnan(c.try_cast("double")) & (F.abs(c.try_cast("double")) != float("inf"))
    text = trimmed_cell(c)
    too_large = F.when(text.startswith("-"), F.lit(f"-{LARGEST}")).otherwise(F.lit(LARGEST)).cast(QUANTITY_TYPE)
    return F.when(typed, F.when(finite, F.coalesce(c.try_cast(QUANTITY_TYPE), too_large))).when(
        text.rlike(DECIMAL_TEXT), F.coalesce(text.try_cast(QUANTITY_TYPE), too_large)
    )


def quantity_or_zero(col: ColumnLike) -> Column:
    """The quantity with blank or unreadable cells counted as 0."""
    return F.coalesce(quantity(col), F.lit(0).cast(QUANTITY_TYPE))


def as_double(col: ColumnLike) -> Column:
    """Present an exact total as a double at the edge of a result."""
    return as_column(col).cast("double")
