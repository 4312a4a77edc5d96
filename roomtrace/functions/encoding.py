"""Column expressions that write readings back out as JSON text or bytes.

The JSON is assembled from escaped parts rather than ``to_json`` of a
struct, because a reading's value may be NaN or infinite (written as the
strings "NaN", "Infinity", "-Infinity" so the text stays valid JSON) and
null fields must be written, not left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _json_element(col: Column) -> Column:
    """The JSON text of ``col``: that of an array of it, without the brackets."""
    text = F.to_json(F.array(col))
    return text.substr(F.lit(2), F.length(text) - 2)


def json_string(col: Column) -> Column:
    """A JSON string literal for ``col`` (escaped), or ``null``."""
    return _json_element(col.cast("string"))


def _micros(ts: Column) -> Column:
    """The microseconds of a local time within its second."""
    return F.pmod(F.date_part(F.lit("SECOND"), ts) * 1_000_000, F.lit(1_000_000)).cast("long")


def json_double(col: Column) -> Column:
    """A JSON value for a double: a number, a quoted NaN/Infinity, or null."""
    return (F.when(col.isNull(), F.lit("null"))
            .when(F.isnan(col), F.lit('"NaN"'))
            .when(col == F.lit(float("inf")), F.lit('"Infinity"'))
            .when(col == F.lit(float("-inf")), F.lit('"-Infinity"'))
            .otherwise(_json_element(col)))


def json_timestamp_array(ts: Column) -> Column:
    """A local time as the array [year, month, day, hour, minute, second, nanos]."""
    nanos = _micros(ts) * 1000
    parts = F.concat_ws(",", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                        F.minute(ts), F.second(ts), nanos)
    return F.when(ts.isNull(), F.lit("null")).otherwise(F.concat(F.lit("["), parts, F.lit("]")))


def json_timestamp_text(ts: Column) -> Column:
    """A local time as quoted ISO text with six fraction digits, or null.

    ISO text has years of four digits; a time in another year is written as the array.
    """
    text = ts.cast("string")
    iso = F.concat(F.lit('"'), text.substr(1, 10), F.lit("T"), text.substr(12, 8), F.lit("."),
                   F.lpad(_micros(ts).cast("string"), 6, "0"), F.lit('"'))
    return (F.when(ts.isNull(), F.lit("null")).when(F.year(ts).between(0, 9999), iso)
            .otherwise(json_timestamp_array(ts)))


def reading_payload(sensor_id: Column, ts: Column, value: Column) -> Column:
    """JSON object text of a reading: sensorId, timestamp (array form), value."""
    return F.concat(F.lit('{"sensorId":'), json_string(sensor_id),
                    F.lit(',"timestamp":'), json_timestamp_array(ts),
                    F.lit(',"value":'), json_double(value), F.lit("}"))


def export_line(seq: Column, sensor_id: Column, ts: Column, value: Column) -> Column:
    """One JSON line of an exported reading: seq, sensorId, timestamp (ISO), value."""
    return F.concat(F.lit('{"seq":'), F.coalesce(seq.cast("string"), F.lit("null")),
                    F.lit(',"sensorId":'), json_string(sensor_id),
                    F.lit(',"timestamp":'), json_timestamp_text(ts),
                    F.lit(',"value":'), json_double(value), F.lit("}"))


def utf8(col: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(col, "UTF-8")
