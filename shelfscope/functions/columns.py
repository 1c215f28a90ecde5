"""Small helpers for accepting column names or Column objects."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[str, Column]


def as_column(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col
