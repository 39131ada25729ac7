"""Higher-order functions over arrays of structs.

Each function maps an array column to a new column with ``filter``,
``transform``, ``exists`` or ``aggregate``; nothing explodes the array, so the
row count and order of elements are preserved and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_where_suffix(items: str | Column, field: str, suffix: str) -> Column:
    """Elements whose ``field`` ends with ``suffix`` (case-sensitive), in order.
    NULL elements and NULL fields are dropped."""
    return F.filter(_col(items), lambda i: i[field].endswith(suffix))


def any_suffix(items: str | Column, field: str, suffix: str) -> Column:
    """True when some element's ``field`` ends with ``suffix``.

    Three-valued like SQL ``EXISTS``: false for an empty array, NULL when no
    element tests true but some test is NULL, NULL for a NULL array."""
    return F.exists(_col(items), lambda i: i[field].endswith(suffix))


def to_cents(x: Column) -> Column:
    """Multiply by 100 in double arithmetic and truncate toward zero to INT;
    NULL when the input is NULL or the result is outside INT range."""
    return (x * F.lit(100)).try_cast("int")


def cents_of(items: str | Column, field: str) -> Column:
    """One INT cents value per element, in order (NULL for a NULL element)."""
    return F.transform(_col(items), lambda i: to_cents(i[field]))


def count_and_mean(items: str | Column, field: str) -> Column:
    """Fold the array into ``struct(n INT, mean DOUBLE)`` over elements whose
    ``field`` is not NULL: a count and running sum, finished into a mean.

    ``n`` is 0 when nothing is priced and the mean is then NULL; a NULL array
    gives NULL."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("total"))

    def merge(acc: Column, i: Column) -> Column:
        v = i[field]
        return F.when(
            i.isNotNull() & v.isNotNull(),
            F.struct((acc["n"] + 1).alias("n"), (acc["total"] + v).alias("total")),
        ).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.struct(
            acc["n"].alias("n"),
            F.when(acc["n"] > 0, acc["total"] / acc["n"]).alias("mean"),
        )

    return F.aggregate(_col(items), zero, merge, finish)
