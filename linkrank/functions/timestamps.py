"""The revision time rule.

A revision time is valid when its text is exactly ``yyyy-MM-ddTHH:mm:ssZ``
with ASCII digits and names a real UTC date and time.  Valid times become
zone-free timestamps, so the session time zone never changes a result.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of a revision time, e.g. 2006-01-23T02:39:36Z.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
TS_LENGTH = 20

_TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_ts_text(c: Column | str) -> Column:
    """True when the text has the exact shape; the calendar is checked by parse_ts."""
    c = _col(c)
    return (F.length(c) == TS_LENGTH) & c.rlike(TS_PATTERN)


def parse_ts(c: Column | str) -> Column:
    """Parse a revision time to ``timestamp_ntz``; NULL when it is invalid."""
    c = _col(c)
    return F.when(valid_ts_text(c), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def ts_fault(c: Column | str) -> Column:
    """Why a revision time is invalid: null, empty, shape or calendar; NULL if valid."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(~valid_ts_text(c), F.lit("shape"))
        .when(parse_ts(c).isNull(), F.lit("calendar"))
    )


@dataclass(frozen=True)
class Cutoff:
    """A validated cutoff: its text form and the matching zone-free literal."""

    text: str
    when: _dt.datetime

    @property
    def literal(self) -> Column:
        return F.lit(self.when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_cutoff(as_of: str) -> Cutoff:
    """Validate a cutoff before any job starts; raises ValueError when malformed."""
    if not isinstance(as_of, str) or not _TS_RE.fullmatch(as_of):
        raise ValueError(f"cutoff must look like 2007-01-01T00:00:00Z, got {as_of!r}")
    try:
        when = _dt.datetime.strptime(as_of, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError as exc:
        raise ValueError(f"cutoff names no real time: {as_of!r}") from exc
    return Cutoff(as_of, when)


# Lenient form: the same fields, any number of digits each, text after Z ignored.
LENIENT_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+)T([0-9]+):([0-9]+):([0-9]+)Z"


# Fields that lead this many years ahead are past any cutoff, and soon past what a timestamp holds.
FURTHEST = 25_000


def lenient_ts(c: Column | str) -> Column:
    """Parse a revision time the lenient way: out-of-range fields roll over.

    30 February becomes 2 March (1 March in a leap year), hour 25 the next
    day's 01:00, and text after the closing Z is ignored; a time that does
    not match the field layout, or that lies more than ``FURTHEST`` years ahead,
    is NULL.  The result is zone-free.
    """
    c = _col(c)
    part = [F.regexp_extract(c, LENIENT_PATTERN, i).try_cast("long") for i in range(1, 7)]
    year, month, day, hour, minute, second = part
    months = month - 1
    first = F.try_make_timestamp_ntz(
        (year + F.floor(months / 12)).try_cast("int"),
        (F.pmod(months, F.lit(12)) + 1).cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    shift = F.make_dt_interval(*[n.try_cast("int") for n in (day - 1, hour, minute)], second.cast("double"))
    fits = (year + months / 12 <= FURTHEST) & (day <= 366 * FURTHEST) & (hour <= 8784 * FURTHEST) & (second <= 31_622_400 * FURTHEST)
    return F.when(c.rlike(LENIENT_PATTERN) & fits, first + shift)
