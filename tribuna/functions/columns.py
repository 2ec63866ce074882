"""Column expressions used across the plans.

All helpers return JVM-side expressions, so they stay inside whole-stage code
generation and never raise under ANSI mode: input that does not parse gives
null instead of an error.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"
SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_minutes(c: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM' without zone to timestamp_ntz; anything else is null."""
    c = col(c)
    return F.when(c.rlike(MINUTES_PATTERN), c.try_cast("timestamp_ntz"))


def parse_local_seconds(c: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' without zone to timestamp_ntz; anything else is null."""
    c = col(c)
    return F.when(c.rlike(SECONDS_PATTERN), c.try_cast("timestamp_ntz"))


def date_prefix(c: str | Column) -> Column:
    """Date of the first ten characters ('YYYY-MM-DD'); null when they are no valid date."""
    c = col(c)
    return F.when(c.rlike(DATE_PREFIX_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def uri_tail_id(c: str | Column) -> Column:
    """The all-digit tail after the last '/' of a URI as a long, else null."""
    digits = F.regexp_extract(col(c), r"/(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def supplier_key(c: str | Column) -> Column:
    """A tax id with every non-digit removed, kept only with 11 (person) or 14 (firm) digits."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.when(F.length(digits).isin(11, 14), digits)


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics mapped to their base letter, from Unicode decomposition."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def strip_accents(c: str | Column) -> Column:
    """Remove diacritics from precomposed Latin letters and drop combining marks."""
    return F.translate(F.regexp_replace(col(c), r"\p{M}", ""), _ACCENTED, _PLAIN)


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner white space, remove accents and upper-case."""
    spaced = F.trim(F.regexp_replace(col(c), r"\s+", " "))
    return F.upper(strip_accents(spaced))


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """round half up(numerator / denominator, places) for non-negative integers, exactly.

    Integer arithmetic avoids the binary rounding of doubles, so 2.5 ties and
    values such as 0.29745 round the same way on every engine. Null when the
    denominator is null or 0.
    """
    n = col(numerator).cast("decimal(30,0)")
    d = col(denominator).cast("decimal(30,0)")
    scale = 10 ** places
    x = n * (2 * scale) + d
    y = d * 2
    q = ((x - F.pmod(x, y)).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("decimal(30,0)")
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def band(value: str | Column, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label from the first cut with value >= threshold; null or below all gets ``otherwise``."""
    v = col(value)
    expr = None
    for threshold, label in cuts:
        expr = (F.when(v >= threshold, label) if expr is None else expr.when(v >= threshold, label))
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def first_day_of_month(year: str | Column, month: str | Column) -> Column:
    """make_date(year, month, 1) when both are present and month is 1-12, else null."""
    y, m = col(year), col(month)
    ok = y.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def yyyymmdd(d: str | Column) -> Column:
    """Integer date key yyyymmdd."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def stamp(ts) -> Column:
    """A run time as a timestamp literal."""
    return F.lit(ts).cast("timestamp")


def json_text(c: str | Column) -> Column:
    """A nested value as compact JSON text with every field present, nulls included."""
    return F.to_json(col(c), {"ignoreNullFields": "false"})
