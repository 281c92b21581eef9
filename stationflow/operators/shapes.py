"""Which paths and value types JSON messages hold, at every depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.session import run_folder

# Levels that one pass over the messages walks down; deeper messages take further passes.
_LEVELS = 4

_MAP, _LIST = "map<string,variant>", "array<variant>"


def value_type(value: Column) -> Column:
    """The JSON type of a VARIANT value."""
    names = {"OBJ": "object", "ARR": "array", "STR": "string", "BOO": "boolean", "VOI": "null"}
    # A lookup reads the value once; a chain of conditions would read it again for each of them.
    lookup = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, F.substring(F.schema_of_variant(value), 1, 3)), F.lit("number"))


def _children(node: Column) -> Column:
    """What an object or list holds, each with its path: keys joined by dots, ``[]`` for the places of a list."""
    path, value = node["path"], node["value"]
    prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    members = F.transform(F.map_entries(F.try_variant_get(value, "$", _MAP)),
                          lambda e: F.struct(F.concat(prefix, e["key"]).alias("path"), e["value"].alias("value")))
    places = F.transform(F.try_variant_get(value, "$", _LIST),
                         lambda v: F.struct(F.concat(path, F.lit("[]")).alias("path"), v.alias("value")))
    return F.coalesce(members, places, F.array().cast("array<struct<path:string,value:variant>>"))


def message_shapes(messages: DataFrame, value: str, keys: list[str], work: str) -> DataFrame:
    """Per ``keys``, path and JSON type: how many messages have such a value at least once.

    ``value`` is a VARIANT column of objects.  Each row is walked level by
    level in place; only rows that nest deeper go through another pass, so
    there is no limit to the depth.
    """
    top = F.array(F.struct(F.lit("").alias("path"), F.col(value).alias("value")))
    rows = messages.select(*keys, F.array().cast("array<string>").alias("found"), top.alias("nodes"))
    done = []
    while True:
        for _ in range(_LEVELS):
            # Generators keep each step of a level apart, computed once for all of its uses.
            rows = rows.select(*keys, "found", F.inline(F.array(F.struct(F.flatten(F.transform("nodes", _children)).alias("nodes")))))
            typed = F.transform("nodes", lambda n: F.struct(n["path"].alias("path"), n["value"].alias("value"), value_type(n["value"]).alias("type")))
            rows = rows.select(*keys, "found", F.inline(F.array(F.struct(typed.alias("nodes")))))
            # Spark hashes texts in a union, but compares structs pair by pair.
            types = F.transform("nodes", lambda n: F.concat(n["type"], F.lit(":"), n["path"]))
            deeper = F.transform(F.filter("nodes", lambda n: n["type"].isin("object", "array")), lambda n: F.struct(n["path"].alias("path"), n["value"].alias("value")))
            rows = rows.select(*keys, F.array_union("found", types).alias("found"), deeper.alias("nodes"))
        path = run_folder(work, "shapes")
        rows.write.parquet(path)
        walked = messages.sparkSession.read.parquet(path)
        done.append(walked.where(F.size("nodes") == 0).select(*keys, F.explode("found").alias("_found")))
        rows = walked.where(F.size("nodes") > 0)
        if rows.isEmpty():
            counts = reduce(DataFrame.unionByName, done).groupBy(*keys, "_found").agg(F.count("*").alias("messages"))
            place = F.instr("_found", ":")
            return counts.select(*keys, F.substr("_found", place + 1).alias("path"), F.substr("_found", F.lit(1), place - 1).alias("value_type"), "messages")
