"""Strict readers of JSON text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Closes the list that a text is parsed in, with a digest of the text that no
# text can hold itself.  It comes second only when the text was exactly one value.
_END = "_end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(value: Column) -> Column:
    """Binary value as a string, or NULL when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def sole_object(text: Column, schema: T.StructType) -> Column:
    """The one JSON object that the text holds, as a struct with the schema's fields.

    NULL when the text is cut off, is no object, or has anything but white
    space before or after it.
    """
    fields = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())]))
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), fields, _STRICT)
    alone = F.filter(F.array(items), lambda a: (F.size(a) == 2) & (F.get(a, 1)[_END] == mark))
    return F.get(F.get(alone, 0), 0)


def is_json_object(text: Column) -> Column:
    """True when the text holds one complete JSON object and nothing else (NULL text gives false)."""
    return sole_object(text, T.StructType()).isNotNull()


def sole_value(text: Column) -> Column:
    """The one JSON value that the text holds, as a VARIANT; NULL for anything else."""
    mark = F.xxhash64(text).cast("string")
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(items, "$[1]", "string") == mark) & F.variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(items, "$[0]", "variant"))


@contextmanager
def last_key_wins(spark: SparkSession) -> Iterator[None]:
    """Columns added meanwhile read repeated keys of a VARIANT's text by their last value.

    Spark takes the setting when a column is resolved and not when a job runs.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
