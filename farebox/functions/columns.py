"""Scalar column operators.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that expressions stay inside whole-stage code generation; none is a Python
UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Text put in place of NULL inside the warehouse's surrogate key, as the
# common dbt-utils macro does, so that NULL and an empty string differ.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Company names of the vendor ids; any other id has no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600, "DAY": 86400}


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnLike, data_type: str = "int") -> Column:
    """Cast to an integer type, rounding a fraction half to even (2.5 -> 2).

    Text such as ``'1.0'`` is accepted; text that is no number raises under
    ANSI mode instead of silently becoming NULL.
    """
    return F.bround(_col(c).cast("double"), 0).cast(data_type)


def money(c: ColumnLike, precision: int = 18, scale: int = 3) -> Column:
    """Amounts as exact decimals, so sums keep their cents."""
    return _col(c).cast(f"decimal({precision},{scale})")


_EPOCH_NTZ = "1970-01-01 00:00:00"
_UTC_NAMES = {"UTC", "Z", "GMT", "+00:00", "Etc/UTC", "Etc/GMT", "UTC+00:00"}


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        return False
    return (active.conf.get("spark.sql.session.timeZone", "") or "") in _UTC_NAMES


def _micros_since_epoch(c: ColumnLike) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, whatever the session zone.

    Under a UTC session this is plain arithmetic on the values.  Under any
    other zone, differences of ``timestamp_ntz`` values go through that zone
    and shift wall-clock times it skips (a spring-forward hour), so the time
    is read back from its text with an explicit UTC offset instead.  The
    choice is made when the expression is built.
    """
    ntz = _col(c).cast("timestamp_ntz")
    if _session_is_utc():
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ntz)
    return F.unix_micros(F.concat(ntz.cast("string"), F.lit("Z")).cast("timestamp"))


def _epoch_seconds(c: ColumnLike) -> Column:
    # Whole seconds since 1970-01-01 of a wall-clock time, independent of any zone.
    return _floor_div(_micros_since_epoch(c), 1_000_000)


def wall_clock_as_utc(c: ColumnLike) -> Column:
    """The instant at which a wall-clock time (``timestamp_ntz``) reads the same in UTC."""
    return F.timestamp_micros(_micros_since_epoch(c))


def utc_as_wall_clock(c: ColumnLike) -> Column:
    """Inverse of :func:`wall_clock_as_utc`: the UTC reading of an instant as ``timestamp_ntz``."""
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _floor_div(x: Column, n: int) -> Column:
    # Whole-number division truncates; a dividend made divisible first gives the floor.
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def boundary_diff(unit: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Number of ``unit`` boundaries crossed between two times.

    From 00:00:59 to 00:01:00 one minute boundary is crossed although no
    whole minute has elapsed.  Negative when ``end`` is earlier, NULL when
    either side is NULL.
    """
    n = _UNIT_SECONDS[unit.upper()]
    return _floor_div(_epoch_seconds(end), n) - _floor_div(_epoch_seconds(start), n)


def elapsed_diff(unit: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Number of whole ``unit``s elapsed, truncated toward zero (59 s is 0 minutes)."""
    return F.timestamp_diff(unit.upper(), _col(start), _col(end))


def time_text(c: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock time, fractions cut off.

    Casting a ``timestamp_ntz`` to text does not consult the session zone.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def timestamp_text(c: ColumnLike) -> Column:
    """Format a time as ``yyyy-MM-dd HH:mm:ss``; fractions of a second are cut."""
    return time_text(c)


def parse_timestamp_text(c: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a wall-clock ``timestamp_ntz``."""
    return F.to_timestamp_ntz(_col(c), F.lit(TIME_TEXT_FORMAT))


def _text(c: ColumnLike, is_time: bool) -> Column:
    return time_text(c) if is_time else _col(c).cast("string")


def fingerprint_text(vendor: ColumnLike, pickup: ColumnLike, dropoff: ColumnLike,
                     pu_location: ColumnLike, do_location: ColumnLike, separator: str = "") -> Column:
    """The text that a monthly load fingerprints: five values, NULL as empty.

    With the default empty separator, locations (1, 23) and (12, 3) give the
    same text; pass a separator to keep them apart.
    """
    parts = [
        F.coalesce(_text(vendor, False), F.lit("")),
        F.coalesce(_text(pickup, True), F.lit("")),
        F.coalesce(_text(dropoff, True), F.lit("")),
        F.coalesce(_text(pu_location, False), F.lit("")),
        F.coalesce(_text(do_location, False), F.lit("")),
    ]
    return F.concat_ws(separator, *parts)


def row_fingerprint(vendor: ColumnLike, pickup: ColumnLike, dropoff: ColumnLike,
                    pu_location: ColumnLike, do_location: ColumnLike, separator: str = "") -> Column:
    """16-byte MD5 digest of :func:`fingerprint_text`."""
    return F.unhex(F.md5(fingerprint_text(vendor, pickup, dropoff, pu_location, do_location, separator)))


def surrogate_key(*cols: ColumnLike) -> Column:
    """Hex MD5 of the values joined by ``-``, NULL replaced by a marker text."""
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(F.coalesce(col.cast("string"), F.lit(SURROGATE_NULL)))
    return F.md5(F.concat_ws("-", *parts))


def hash_key(*cols: ColumnLike, separator: str = "||") -> Column:
    """64-bit key of the values joined by ``separator``; NULL values are skipped.

    Equal values give equal keys.
    """
    return F.xxhash64(F.concat_ws(separator, *[_col(c).cast("string") for c in cols]))


def vendor_name(c: ColumnLike) -> Column:
    """Company name of a vendor id; NULL for ids without one."""
    col = _col(c)
    expr = None
    for vid, name in VENDOR_NAMES.items():
        expr = F.when(col == vid, F.lit(name)) if expr is None else expr.when(col == vid, F.lit(name))
    return expr


def service_from_filename(path: ColumnLike) -> Column:
    """Lower-case text of a file's base name before its first ``_``."""
    base = F.substring_index(_col(path), "/", -1)
    return F.lower(F.substring_index(base, "_", 1))


def file_month(path: ColumnLike) -> Column:
    """First day of the ``YYYY-MM`` month named in a monthly file name."""
    month = F.regexp_extract(_col(path), r"(\d{4}-\d{2})", 1)
    return F.to_date(F.concat(month, F.lit("-01")))


def safe_cast(c: ColumnLike, data_type: str, strict: bool = True) -> Column:
    """Cast a column; bad input fails the job when ``strict``, else becomes NULL."""
    col = _col(c)
    return col.cast(data_type) if strict else col.try_cast(data_type)


def fill_default(c: ColumnLike, *fallbacks) -> Column:
    """First non-NULL of a column and fallbacks (columns, names or literals)."""
    rest = [f if isinstance(f, Column) else F.lit(f) for f in fallbacks]
    return F.coalesce(_col(c), *rest)


def calendar_parts(c: ColumnLike) -> tuple[Column, Column, Column]:
    """Date of a wall-clock time, first day of its month, and its year."""
    day = _col(c).cast("date")
    return day, F.trunc(day, "month"), F.year(day)
