"""Guarded ratios, rounding rules and time helpers as Spark column expressions.

All helpers build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c) -> Column:
    return col(c).cast("double")


def pct(numerator, denominator) -> Column:
    """numerator / denominator x 100 as a double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(dbl(numerator), dbl(denominator)) * F.lit(100.0)


def chg(start, end) -> Column:
    """Percent change from ``start`` to ``end``; NULL when ``start`` is 0 or NULL."""
    diff = (col(end) - col(start)).cast("double")
    return F.try_divide(diff, dbl(start)) * F.lit(100.0)


def round_half_up(c, scale: int) -> Column:
    """Half-up rounding (Spark's ``round``)."""
    return F.round(col(c), scale)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def date_from_key(date_key) -> Column:
    """yyyyMMdd integer to a date."""
    k = col(date_key)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def date_key_of(date) -> Column:
    """Date to its yyyyMMdd integer key."""
    d = col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def midnight_utc(date) -> Column:
    """The UTC instant at the start of a date."""
    return F.timestamp_seconds(F.unix_date(col(date)).cast("bigint") * F.lit(86400))


def ts_lit(value) -> Column:
    """A timestamp literal for an ISO text, a date or a datetime, read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def as_date(value) -> _dt.date:
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        return value.astimezone(_dt.timezone.utc).date() if value.tzinfo else value.date()
    return value


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def text_trim(c) -> Column:
    """Trim all leading and trailing white space (``trim`` strips only spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def symbol_key(c) -> Column:
    """Upper-cased symbol with surrounding white space removed."""
    return F.upper(text_trim(c))


def nulls_last_order(c, ascending: bool) -> Column:
    return col(c).asc_nulls_last() if ascending else col(c).desc_nulls_last()


_SHIFT = 2**63
_TIE_SCALE = 10**20


def seq_key(ts, tiebreak=None, tiebreak_descending: bool = False, is_date: bool = False) -> Column:
    """One sortable decimal combining a timestamp (or date) with a bigint tie-break.

    ``min_by``/``max_by`` over a struct ordering fall back to sort-based
    aggregation; a single decimal key keeps them in hash aggregation with
    map-side partial aggregation. With ``tiebreak_descending`` a lower tie-break
    value sorts later, so ``max_by`` picks the lowest tie-break among equal times.
    """
    c = col(ts)
    base = F.unix_date(c).cast("bigint") if is_date else F.unix_micros(c)
    key = base.cast("decimal(38,0)") * F.lit(Decimal(_TIE_SCALE)).cast("decimal(38,0)")
    if tiebreak is not None:
        tb = col(tiebreak).cast("decimal(38,0)") + F.lit(Decimal(_SHIFT)).cast("decimal(38,0)")
        if tiebreak_descending:
            tb = F.lit(Decimal(2 * _SHIFT - 1)).cast("decimal(38,0)") - tb
        key = key + tb
    return key.cast("decimal(38,0)")

