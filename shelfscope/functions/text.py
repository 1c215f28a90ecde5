"""Key and identifier rules shared by every review list.

Extract cells arrive as text padded with spaces, zero-padded when numeric, and
with hyphens in some sources but not others.  These helpers turn them into the
canonical key parts the rules group and join on.  All are built-in Column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.columns import ColumnLike, as_column

# Text written for a missing key part when a ref is rendered.
MISSING_PART = "NA"

ALL_DIGITS = r"^[0-9]+$"
# Finished-goods item shape: digits then letters; raw-material shape: digits only.
FG_ITEM_SHAPE = r"^[0-9]+[a-zA-Z]+$"
RM_ITEM_SHAPE = r"^[0-9]+$"


def trimmed(col: ColumnLike) -> Column:
    """Cell text with surrounding spaces removed; null stays null."""
    return F.trim(as_column(col))


def canonical_id(col: ColumnLike) -> Column:
    """Id rule: trim; an all-digit value loses leading zeros ('010' -> '10', '000' -> '0').

    Non-numeric text is kept as trimmed.  The rule runs on text, so an id never
    passes through a floating-point number and large codes print in full.
    """
    return without_leading_zeros(trimmed(col))


def item_code(col: ColumnLike) -> Column:
    """An item number however it is written: trimmed, without '-', and without leading zeros if all digits."""
    return without_leading_zeros(strip_hyphens(col))


def without_leading_zeros(text: Column) -> Column:
    """All-digit text without leading zeros ('000' -> '0'); other text as it is."""
    stripped = F.ltrim(text, F.lit("0"))
    no_zeros = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    return F.when(is_all_digits(text), no_zeros).otherwise(text)


def is_all_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits (checked without a regex)."""
    return (F.length(text) > 0) & (F.translate(text, "0123456789", "") == "")


def strip_hyphens(col: ColumnLike) -> Column:
    """Label SKU as the rules key it: trimmed, every '-' removed, case kept."""
    return F.translate(trimmed(col), "-", "")


def dashes_to_underscores(col: ColumnLike) -> Column:
    """Composite key as the health reports key it: trimmed, every '-' turned into '_'."""
    return F.translate(trimmed(col), "-", "_")


def make_ref(*parts: ColumnLike) -> Column:
    """Render the composite key 'a_b', writing 'NA' for a null part."""
    return F.concat_ws("_", *[F.coalesce(as_column(p), F.lit(MISSING_PART)) for p in parts])


def split_piece(col: ColumnLike, index: int, sep: str = "-") -> Column:
    """The 0-based piece of `col` split at a literal separator; null when absent.

    Unlike `split_part`, a missing piece is null rather than the empty string.
    """
    pieces = F.split(as_column(col), _literal_pattern(sep))
    return F.get(pieces, index)


def piece_count(col: ColumnLike, sep: str = "-") -> Column:
    """Number of separator-delimited pieces; 0 for null."""
    c = as_column(col)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(F.split(c, _literal_pattern(sep))))


def has_shape(col: ColumnLike, pattern: str) -> Column:
    """True when the trimmed text matches the pattern; false (not null) for null text."""
    return F.coalesce(trimmed(col).rlike(pattern), F.lit(False))


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
