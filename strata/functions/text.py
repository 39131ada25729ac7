"""Cleaning and protection expressions for text columns.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
ANSI mode stays on; parsing uses ``try_cast`` so bad text becomes NULL instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of the stored SQL masking function; ``x`` is its argument.
MASK_KEEP_LAST_SQL = "concat(repeat('*', length(x) - 2), right(x, 2))"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_int(c: str | Column) -> Column:
    """Text as a base-10 INT; outer white space ignored; NULL unless a whole
    number within INT range (so '19??', '4.7', '12,500,000' give NULL)."""
    return _col(c).try_cast("int")


def parse_double(c: str | Column) -> Column:
    """Decimal text as a DOUBLE; outer white space ignored; NULL for anything else,
    such as 'NaN', 'Infinity', '4.5f', '0x1p3' or a number beyond the range."""
    c = _col(c)
    number = F.when(c.rlike(DECIMAL), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def int_or_sentinel(c: str | Column, sentinel: str = "NA", value: int = 0) -> Column:
    """``value`` when the text is exactly ``sentinel``, else :func:`parse_int`.
    NULL stays NULL."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(value)).otherwise(parse_int(c))


def flag(c: str | Column) -> Column:
    """'1' -> true, '0' -> false, anything else (NULL included) -> NULL."""
    c = _col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def default_if_null(c: str | Column, default: str) -> Column:
    """Replace NULL with ``default``; other values stay as they are."""
    return F.coalesce(_col(c), F.lit(default))


def mask_keep_last(c: str | Column, keep: int = 2) -> Column:
    """Star every character except the last ``keep``; shorter text is unchanged,
    NULL stays NULL. Length counts characters, not bytes."""
    c = _col(c)
    stars = F.repeat(F.lit("*"), F.greatest(F.length(c) - keep, F.lit(0)))
    return F.concat(stars, F.right(c, F.lit(keep)))


def sanitize_identifier(c: str | Column) -> Column:
    """Replace each character outside A-Z, a-z and 0-9 with one underscore."""
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9]", "_")


def redact(c: str | Column, hide: bool, placeholder: str = "REDACTED") -> Column:
    """``placeholder`` when ``hide`` is true, else the value unchanged.

    ``hide`` is decided once per query (for example, whether the caller is in a
    group), so it enters the plan as a literal and is folded away."""
    return F.lit(placeholder) if hide else _col(c)
