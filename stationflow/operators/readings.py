"""Observation messages to typed readings.

The path is row-local: decode the value bytes, parse the JSON once with the
declared message schema, cast each field, and keep rows whose record time
parses.  Nothing here shuffles, so it runs inside the scan's stage on batch
tables and on every micro-batch of a stream alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.casts import decimal_number, lenient_integer, parse_record_time
from stationflow.functions.json import sole_object, utf8_text
from stationflow.schemas import READING_MESSAGE_SCHEMA, READING_SOURCES
from pyspark.sql.types import StructType

MESSAGE = "_message"


def decode_value(value: Column) -> Column:
    """The topic value as message text; NULL for a NULL value or invalid UTF-8."""
    return utf8_text(value)


def parse_message(text: Column, schema: StructType = READING_MESSAGE_SCHEMA) -> Column:
    """The message text parsed into the declared struct.

    Field names are case-sensitive, unknown keys are ignored and a repeated
    key keeps its last value.  Text that is not exactly one JSON object gives
    NULL.
    """
    return sole_object(text, schema)


def json_integer(value: Column) -> Column:
    """A VARIANT's value when it is a JSON integer in the INT range, else NULL."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def first_list_value(text: Column) -> Column:
    """``value`` of the first element of a JSON list of objects, given as text."""
    first = F.get(F.from_json(text, "array<string>"), 0)
    return F.from_json(first, "value string")["value"]


def reading_columns(message: Column) -> list[Column]:
    """The 14 reading columns cast from a parsed message struct, in order."""
    out = []
    for name, field, kind in READING_SOURCES:
        raw = message[field]
        if kind == "int_json":
            value = json_integer(raw)
        elif kind == "record_time":
            value = parse_record_time(raw)
        elif kind in ("smallint", "int"):
            value = lenient_integer(raw, kind)
        elif kind == "float":
            value = decimal_number(raw, "float")
        elif kind == "first_value":
            value = first_list_value(raw)
        else:
            value = raw
        out.append(value.alias(name))
    return out


def messages_to_readings(
    df: DataFrame,
    text: Column,
    keep: Sequence[str] = (),
    keep_untimed: bool = False,
) -> DataFrame:
    """Typed readings from a column of message text.

    ``keep`` names input columns carried in front of the reading columns (for
    example the topic partition and offset).  The parse happens once per
    message: the struct is produced by a generator, so the optimizer can
    neither split it into one parse per field nor push the record-time filter
    below it and parse the text again.
    """
    parsed = df.select(*keep, F.inline(F.array(F.struct(parse_message(text).alias(MESSAGE)))))
    out = parsed.select(*keep, *reading_columns(F.col(MESSAGE)))
    if not keep_untimed:
        out = drop_untimed(out)
    return out


def drop_untimed(readings: DataFrame) -> DataFrame:
    """Keep readings whose record time parsed; a NULL station passes."""
    return readings.where(F.col("record_time").isNotNull())


def topic_readings(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings of Kafka-shaped topic records (``value`` BINARY)."""
    return messages_to_readings(records, decode_value(F.col("value")), keep=keep)


def text_readings(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Readings of a column that already holds message text (archive bodies)."""
    return messages_to_readings(df, F.col(text_col), keep=keep)
