"""Shared fragments of the reference SQL (DuckDB dialect).

Each query of the library has a reference statement that states its result
directly over the extract tables, independent of the Spark plan; tests run
both and compare.  These fragments spell the shared cell rules once.
"""

from __future__ import annotations

DECIMAL = "DECIMAL(38,10)"


def qty(col: str) -> str:
    """Quantity rule: trimmed plain decimal text, else null."""
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST(trim({col}) AS {DECIMAL}) END)"
    )


def qty0(col: str) -> str:
    return f"coalesce({qty(col)}, 0::{DECIMAL})"


def readable(col: str) -> str:
    return f"coalesce(regexp_matches(trim({col}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'), false)"


def cid(col: str) -> str:
    """Id rule: trim; all-digit text loses leading zeros."""
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '^[0-9]+$') "
        f"THEN coalesce(nullif(ltrim(trim({col}), '0'), ''), '0') ELSE trim({col}) END)"
    )


def nohyphen(col: str) -> str:
    return f"replace(trim({col}), '-', '')"


def underscored(col: str) -> str:
    return f"replace(trim({col}), '-', '_')"


def ref(a: str, b: str) -> str:
    return f"(coalesce({a}, 'NA') || '_' || coalesce({b}, 'NA'))"


def piece(col: str, i: int) -> str:
    """1-based piece of a '-'-separated text, null when absent."""
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE string_split({col}, '-')[{i}] END)"


def month(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), '^[0-9]{{4}}(0[1-9]|1[0-2])$') THEN CAST(trim({col}) AS INTEGER) END)"


def in_horizon(month_expr: str, date_col: str) -> str:
    lo = f"(year({date_col}) * 100 + month({date_col}))"
    last = f"(date_trunc('month', {date_col}) + INTERVAL 11 MONTH)"
    hi = f"(year({last}) * 100 + month({last}))"
    return f"coalesce({month_expr} BETWEEN {lo} AND {hi}, false)"


FG_SHAPE = "'^[0-9]+[a-zA-Z]+$'"
RM_SHAPE = "'^[0-9]+$'"
