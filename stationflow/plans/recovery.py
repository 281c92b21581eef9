"""Jobs that carry observations all the way into the store, and rebuild what was lost."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.casts import decimal_number, lenient_integer, parse_record_time
from stationflow.operators.collect import observations
from stationflow.operators.ranking import first_by
from stationflow.operators.readings import MESSAGE, decode_value, first_list_value, json_integer, parse_message, text_readings
from stationflow.plans.archive import archive, replay_archive_to_readings
from stationflow.plans.collector import responses
from stationflow.plans.store import accepted_readings, check_readings, max_stored_id, not_stored
from stationflow.plans.topic import POSITION, records
from stationflow.schemas import MESSAGE_SCHEMA, READING_COLUMNS
from stationflow.session import work_dir
from stationflow.sinks.store import append_rows, stored_rows, with_new_ids, write_rejects
from stationflow.sources.tables import read_table
from stationflow.streaming.collect import Output, archive_in_place, deliver, publish_to_files

PAIR = ["station_id", "record_time"]
MEASURES = READING_COLUMNS[2:]


def archive_replay_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, the hourly polls that the raw archive alone can bring back."""
    readings = replay_archive_to_readings(spark, root).where(F.col("station_id").isNotNull())
    return readings.groupBy("station_id", F.to_date("record_time").alias("day")).agg(
        F.countDistinct(F.hour("record_time")).cast("int").alias("hours_recoverable"),
        F.countDistinct("record_time").alias("readings"), F.count("*").alias("objects"))


def _dropped_fields(df: DataFrame, text: Column, keep: Sequence[Column]) -> DataFrame:
    parsed = df.select(*keep, F.inline(F.array(F.struct(parse_message(text, MESSAGE_SCHEMA).alias(MESSAGE)))))
    field = F.col(MESSAGE)
    return parsed.select(
        *[c for c in parsed.columns if c != MESSAGE],
        json_integer(field["station_id"]).alias("station_id"), parse_record_time(field["record_time"]).alias("record_time"),
        field["observation_time"].alias("observation_time"), field["weatherCode"].alias("weather_code"),
        first_list_value(field["weatherDesc"]).alias("weather_desc"),
        *[lenient_integer(field[name], "smallint").alias(column) for column, name in
          (("humidity", "humidity"), ("feels_like_c", "FeelsLikeC"), ("feels_like_f", "FeelsLikeF"))],
        *[decimal_number(field[name]).alias(column) for column, name in
          (("precip_inches", "precipInches"), ("visibility_miles", "visibilityMiles"), ("pressure_inches", "pressureInches"))],
    ).where("station_id IS NOT NULL AND record_time IS NOT NULL")


def recover_dropped_fields(spark: SparkSession, root: str) -> DataFrame:
    """The nine message fields that readings do not keep, one row per station and time.

    Each row is taken whole from one message: the first on the topic, or
    else from the archive object with the smallest key.
    """
    none = F.lit(None)
    topic = _dropped_fields(records(spark, root), decode_value(F.col("value")),
                            [F.lit(0).alias("_source"), *map(F.col, POSITION), none.cast("string").alias("object_key")])
    objects = _dropped_fields(archive(spark, root), F.col("body"),
                              [F.lit(1).alias("_source"), none.cast("int").alias("partition"), none.cast("bigint").alias("offset"), F.col("object_key")])
    order = ["_source", *POSITION, "object_key"]
    columns = [c for c in topic.columns if c not in order]
    return first_by(topic.unionByName(objects), PAIR, [F.col(c) for c in order], columns=columns, many_keys=True)


def rebuild_reading_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One reading per station and time from the store, the topic and the archive, in this order.

    The result is also written below ``work`` as a table that can take the
    place of ``weather_data``.  Recovered readings get new ids.
    """
    work = work or work_dir(spark, "rebuild_reading_history")
    weather = read_table(spark, root, "weather_data")
    objects = check_readings(replay_archive_to_readings(spark, root), read_table(spark, root, "weather_stations"))
    sources = [
        ("store", weather), ("topic", accepted_readings(spark, root)), ("archive", objects.where(F.size("rules") == 0)),
    ]
    order = ["_rank", "id", "partition", "offset", "object_key"]
    types = {"id": "bigint", "partition": "int", "offset": "bigint", "object_key": "string"}
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(rank).alias("_rank"), F.lit(name).alias("source"),
                  *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
                  F.col("station_id").cast("bigint").alias("station_id"), "record_time", *MEASURES)
        for rank, (name, df) in enumerate(sources)])
    first_by(rows, PAIR, [F.col(c) for c in order], many_keys=True).write.parquet(f"{work}/chosen")
    chosen = spark.read.parquet(f"{work}/chosen")
    recovered = with_new_ids(chosen.where("source <> 'store'"), max_stored_id(weather), ["record_time", "station_id"], work)
    columns = ["id", *PAIR, "source", *MEASURES]
    history = chosen.where("source = 'store'").select(*columns).unionByName(recovered.select(*columns))
    history.write.parquet(f"{work}/history")
    history = spark.read.parquet(f"{work}/history")
    append_rows(history, f"{work}/store", "weather_data")
    return history


def ingest_fetched_observations(spark: SparkSession, root: str, work: str | None = None, outputs: Sequence[Output] | None = None) -> DataFrame:
    """Fetched responses to messages, archive, topic, checked readings and new rows of the store, in one run.

    Every message goes to all ``outputs``; by default these are an archive
    below ``work`` with one object per key and a topic export, and each run
    adds to both.  One that fails stops neither the others nor the store, and
    is reported at the end.  Readings that break a rule go to the
    rejects; of the others, those not stored yet are appended.
    """
    work = work or work_dir(spark, "ingest_fetched_observations")
    path = f"{work_dir(spark, 'fetched_messages')}/messages"
    observations(responses(spark, root)).where("record_time IS NOT NULL").write.parquet(path)
    messages = spark.read.parquet(path)
    checked = check_readings(text_readings(messages, "message", keep=("response_id",)), read_table(spark, root, "weather_stations"))
    write_rejects(checked, f"{work}/rejects")
    weather, appended = read_table(spark, root, "weather_data"), stored_rows(spark, f"{work}/store", "weather_data")
    accepted = checked.where(F.size("rules") == 0).drop("rules")
    new = first_by(not_stored(accepted, weather, appended), PAIR, [F.col("response_id")], many_keys=True)
    numbered = with_new_ids(new, max_stored_id(weather, appended), ["record_time", "response_id"], work)
    append_rows(numbered, f"{work}/store", "weather_data")
    deliver(messages, time.time_ns(), outputs or [archive_in_place(f"{work}/archive", work), publish_to_files(f"{work}/topic")])
    return numbered.select("id", "response_id", *READING_COLUMNS)
