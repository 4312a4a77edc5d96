"""Column expressions that turn request text into typed values.

All parsing stays inside Spark's JVM expressions (no Python UDF): JSON is
parsed once per row into a VARIANT, and each field is checked by its JSON
type before it is converted, so a boolean never passes as 1.0 and a quoted
number is told apart from a structure.  ANSI-safe ``try_*`` forms are used
throughout, so a bad row yields null and a reject reason instead of failing
the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number with an optional sign.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Measurement text: a number, or NaN / Infinity / -Infinity / inf in any
# letter case, with white space around it ignored.
MEASUREMENT_VALUE_PATTERN = (
    r"^\s*(?:" + NUMBER_PATTERN + r"|(?i:nan|inf|-?infinity))\s*$")

# A JSON string that reads as a double: a number, NaN, Infinity or -Infinity.
JSON_TEXT_VALUE_PATTERN = r"^\s*(?:" + NUMBER_PATTERN + r"|NaN|-?Infinity)\s*$"

# Local date-time text: yyyy-MM-ddTHH:mm[:ss[.fraction]] with 1 to 9 digits.
LOCAL_DATE_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?\z")

def measurement_value(text: Column) -> Column:
    """Parse raw measurement text to a double; null when it is not a number."""
    accepted = text.rlike(MEASUREMENT_VALUE_PATTERN)
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(accepted, cleaned.try_cast("double"))


def measurement_accepted(text: Column) -> Column:
    """True when the measurement text reads as a number (null text is false)."""
    return F.coalesce(text.rlike(MEASUREMENT_VALUE_PATTERN), F.lit(False))


# JSON reading as Jackson reads it by default: strict quotes, no bare NaN or
# Infinity tokens, no comments; unknown fields ignored, last duplicate wins.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# Every field is read as text: strings as their content, numbers as their
# digits, structures as compact JSON.  The converters below decide what a
# field's text may be.
READING_JSON = "sensorId STRING, timestamp STRING, value STRING"
ROOM_JSON = "id STRING, description STRING"


# Field of the object put after a body, to see that the body was one whole object.
END_MARK = "_end_of_json_body_c41f7a"


def parse_json_object(text: Column, schema: str) -> Column:
    """The text fields of ``text`` as a struct, or null unless it is one JSON object.

    The text is read as the first of two elements of an array.  Anything after
    the object, a second object included, leaves the closing mark elsewhere.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"1"}}]')),
                           f"array<struct<{schema.replace(' STRING', ': STRING')}, {END_MARK}: STRING>>",
                           JSON_OPTIONS)
    whole = F.filter(F.array(elements), lambda e: (F.size(e) == 2) & (F.get(e, 1)[END_MARK] == "1"))
    return F.get(F.get(whole, 0), 0)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one readable JSON object."""
    return parsed.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_json_null(text: Column) -> Column:
    """True for the JSON literal null."""
    return F.coalesce(text.rlike(r"^\s*null\s*$"), F.lit(False))


def reading_value(text: Column) -> tuple[Column, Column]:
    """The ``value`` of a JSON reading, from its text, as (double, is_bad).

    A JSON number, or a string reading as a number, NaN, Infinity or
    -Infinity, gives that double; missing or null gives 0.0; any other
    string, a boolean or a structure is bad.
    """
    is_number = F.coalesce(text.rlike(JSON_TEXT_VALUE_PATTERN), F.lit(False))
    value = (F.when(text.isNull(), F.lit(0.0))
             .when(is_number, F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double")))
    return value, value.isNull()


def _timestamp_from_parts(year: Column, month: Column, day: Column, hour: Column,
                          minute: Column, second: Column, micros: Column) -> Column:
    """Local date-time from parts, null when any part is out of range."""
    year, month, day, hour, minute, second, micros = (
        c.try_cast("int") for c in (year, month, day, hour, minute, second, micros))
    in_range = (hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
                & micros.between(0, 999_999))
    minute_start = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(in_range, F.timestamp_add(
        "MICROSECOND", second.cast("long") * 1_000_000 + micros, minute_start))


def timestamp_from_array(parts: Column) -> Column:
    """[y, M, d, h, m[, s[, nanos]]] as a local time truncated to microseconds,
    or null when the array is not 5 to 7 valid parts."""
    nanos = F.coalesce(F.get(parts, 6), F.lit(0))
    return F.when(F.size(parts).between(5, 7) & (F.size(F.array_compact(parts)) == F.size(parts))
                  & nanos.between(0, 999_999_999),
                  _timestamp_from_parts(
                      F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), F.get(parts, 3),
                      F.get(parts, 4), F.coalesce(F.get(parts, 5), F.lit(0)),
                      F.floor(nanos / F.lit(1000))))


def timestamp_from_text(text: Column) -> Column:
    """yyyy-MM-ddTHH:mm[:ss[.fraction]] as a local time truncated to
    microseconds, or null when the text has another form or is impossible.

    Once the pattern has matched, every part sits at a fixed position.
    """
    length = F.length(text)
    seconds = F.when(length >= 19, text.substr(18, 2)).otherwise(F.lit("0"))
    micros = F.when(length >= 21, F.rpad(text.substr(F.lit(21), F.lit(6)), 6, "0")) \
        .otherwise(F.lit("0"))
    return F.when(text.rlike(LOCAL_DATE_TIME_PATTERN), _timestamp_from_parts(
        text.substr(1, 4), text.substr(6, 2), text.substr(9, 2), text.substr(12, 2),
        text.substr(15, 2), seconds, micros))


def timestamp_parts(text: Column, body: Column) -> Column:
    """The integer array of a timestamp written as a JSON array in ``body``, else null.

    ``text`` is the timestamp as text, which looks the same for a quoted array.
    Compute it as its own column before :func:`reading_timestamp`, so the
    array is parsed once per row rather than once per reference.
    """
    return F.when(text.startswith("["),
                  F.from_json(body, "timestamp array<bigint>", JSON_OPTIONS)["timestamp"])


def reading_timestamp(text: Column, parts: Column) -> tuple[Column, Column]:
    """The ``timestamp`` of a JSON reading, from its text and its
    :func:`timestamp_parts`, as (local timestamp, is_present).

    An array of 5, 6 or 7 integers [y, M, d, h, m, s, nanos] or the text
    yyyy-MM-ddTHH:mm[:ss[.fraction]] gives that local time, truncated to
    microseconds; missing or null gives null; anything else, or an
    impossible date or time, is bad (present but null).
    """
    ts = (F.when(text.startswith("["), timestamp_from_array(parts))
          .otherwise(timestamp_from_text(text)))
    return ts, text.isNotNull()
