"""Column-level helpers: folder days, line kinds, timestamps, rounding.

Everything here returns a ``Column`` made of Spark built-in expressions, so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadload.sources.schemas import CORRUPT

# Options for the permissive JSON reader. Quoted "NaN" or "Infinity" must not
# pass for a number, so non-numeric number literals are switched off.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "false",
}

# A day folder in a landing path: ``.../<yyyy-mm-dd>/<file>``.
DAY_FOLDER = r"(?:^|/)(\d{4}-\d{2}-\d{2})/"

# ISO-8601 UTC text with 4 to 6 fraction digits and a trailing Z.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{4,6}Z$"


def folder_day(path: Column | str = "path") -> Column:
    """The ``yyyy-mm-dd`` folder of a landing path as a DATE (null if none)."""
    text = F.regexp_extract(_col(path), DAY_FOLDER, 1)
    return F.when(text != "", text.try_cast("date"))


def is_blank(value: Column | str = "value") -> Column:
    """True for an empty or white-space-only line."""
    return _col(value).rlike(r"^\s*$")


def parse_json(value: Column | str, ddl: str) -> Column:
    """Parse JSON text with a declared schema plus the corrupt-record column."""
    return F.from_json(_col(value), f"{ddl}, {CORRUPT} STRING", JSON_OPTIONS)


def parse_failed(parsed: Column | str) -> Column:
    """True when the permissive reader could not fit the whole line."""
    p = _col(parsed)
    return p.isNull() | p.getField(CORRUPT).isNotNull()


def is_json_object(value: Column | str, parsed: Column | str) -> Column:
    """True when the line, ignoring surrounding white space, is one JSON object.

    A line that parsed cleanly and starts with ``{`` is an object. A line the
    reader flagged is checked again as plain JSON (only then is the second
    parse paid for), which separates type mismatches from broken text.
    """
    text = _col(value)
    # Most lines have no white space around the object. Those are told by one character, without walking the whole text.
    starts_object = text.startswith("{") | text.rlike(r"^\s*\{")
    ends_object = text.endswith("}") | F.rtrim(text, F.lit(" \t\r\n\f\v")).endswith("}")
    valid_json = F.try_parse_json(text).isNotNull()
    # Readers stop after the first object; read as a list, the line shows whether another one follows.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return starts_object & ends_object & alone & (~parse_failed(parsed) | valid_json)


def iso_utc_timestamp(text: Column | str) -> Column:
    """Read ISO-8601 UTC text (4 to 6 fraction digits, trailing Z) as an instant.

    Anything else, including impossible calendar dates, gives null. The zone
    is explicit in the text, so the result does not depend on the session.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_UTC), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))


def iso_utc_date(text: Column | str) -> Column:
    """UTC calendar date of ISO-8601 UTC text, null if unreadable."""
    t = _col(text)
    return F.when(iso_utc_timestamp(t).isNotNull(), F.substring(t, 1, 10).cast("date"))


def iso_utc_hour(text: Column | str) -> Column:
    """The instant truncated to its UTC hour, null if unreadable."""
    t = _col(text)
    return F.when(
        iso_utc_timestamp(t).isNotNull(),
        F.to_timestamp(F.concat(F.substring(t, 1, 13), F.lit(":00:00Z")), "yyyy-MM-dd'T'HH:mm:ssX"),
    )


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(_col(c), scale)


def kmh(mps: Column | str) -> Column:
    """Metres per second to kilometres per hour."""
    return _col(mps) * F.lit(3.6)


def per_tonne(value: Column | str, weight_kg: Column | str) -> Column:
    """``value / (weight_kg / 1000)``; null when the weight is 0 or null."""
    w = _col(weight_kg)
    return F.when(w != 0, _col(value) / (w / F.lit(1000.0)))


def size_or_null(arr: Column | str) -> Column:
    """Array size, null for a null array whatever the session's size-of-null setting."""
    a = _col(arr)
    return F.when(a.isNotNull(), F.size(a))


def size_or_zero(arr: Column | str) -> Column:
    """Array size, 0 for a null array (independent of the session's size-of-null setting)."""
    a = _col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def non_null_count(arr: Column | str) -> Column:
    """Number of non-null elements; 0 for a null array."""
    return size_or_zero(F.filter(_col(arr), lambda x: x.isNotNull()))


def inner_lists(lists: Column, part) -> Column:
    """``part`` of every element, flattened; a null list counts as empty."""
    return F.flatten(F.transform(F.coalesce(lists, F.array()), lambda x: F.coalesce(part(x), F.array())))


def digest(value: Column | str = "value") -> Column:
    """A 256-bit content digest of a line, to treat identical lines as one."""
    return F.unhex(F.sha2(_col(value), 256))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
