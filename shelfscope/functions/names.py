"""Header-name cleaning for banner-headed sheets.

Header spellings drift between files ('OO Cases', 'oo cases', 'Item #',
'AdjustedForecastCases', 'Campus No.').  Cleaning maps them all to one
snake_case name so columns can be found by name whatever the file wrote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.columns import ColumnLike, as_column


def clean_name(col: ColumnLike) -> Column:
    """Clean one header cell (without the empty-name and repeat rules).

    Trim; put '_' where a lower-case letter or digit meets an upper-case
    letter; lower-case; '#' becomes 'number' and '%' 'percent'; each run of
    characters other than ASCII letters and digits becomes '_'; edge '_'
    removed.  A null cell cleans to the empty string.
    """
    c = F.trim(F.coalesce(as_column(col), F.lit("")))
    c = F.regexp_replace(c, r"([a-z0-9])([A-Z])", "$1_$2")
    c = F.lower(c)
    c = F.replace(c, F.lit("#"), F.lit("number"))
    c = F.replace(c, F.lit("%"), F.lit("percent"))
    c = F.regexp_replace(c, r"[^a-z0-9]+", "_")
    return F.regexp_replace(c, r"^_+|_+$", "")


def clean_names(cells: ColumnLike) -> Column:
    """Clean a whole header row (an array of cells) into unique names, in column order.

    An empty result becomes 'x' followed by the 1-based position.  A name that
    is taken already gets the first free one of '_2', '_3' and so on.
    """
    cleaned = F.transform(
        as_column(cells),
        lambda c, i: F.transform(F.array(clean_name(c)), lambda n: F.when(n == "", F.concat(F.lit("x"), (i + 1).cast("string"))).otherwise(n))[0],
    )

    def add(taken, name):
        numbered = F.transform(F.sequence(F.lit(2), F.size(taken) + 2), lambda k: F.concat_ws("_", name, k.cast("string")))
        free = F.filter(numbered, lambda n: ~F.array_contains(taken, n))[0]
        return F.concat(taken, F.array(F.when(F.array_contains(taken, name), free).otherwise(name)))

    return F.aggregate(cleaned, F.array().cast("array<string>"), add)
