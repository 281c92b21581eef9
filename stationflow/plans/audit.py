"""Jobs that compare what was fetched, sent and stored, and put damaged or lost readings right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.casts import parse_record_time
from stationflow.functions.json import last_key_wins, sole_value, utf8_text
from stationflow.operators.collect import observations
from stationflow.operators.ranking import first_by
from stationflow.operators.readings import text_readings
from stationflow.operators.rules import check_primary_key
from stationflow.plans.archive import archive
from stationflow.plans.collector import responses
from stationflow.plans.store import check_readings
from stationflow.plans.topic import POSITION, positioned_readings
from stationflow.schemas import MEASURE_COLUMNS
from stationflow.session import run_folder, work_dir
from stationflow.sinks.store import append_rows, correct_readings, on_dates, record_dates, stored_rows, write_rejects
from stationflow.sources.tables import read_table

PAIR = ["station_id", "record_time"]


def _written(df: DataFrame, work: str, name: str) -> DataFrame:
    path = run_folder(work, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _same(left: str, right: str, columns: list[str]) -> Column:
    """Whether two aliased rows agree in all columns, nulls included."""
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return same


def restore_exported_readings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the export ``weather_data_recent`` back into the store under its own ids.

    A row that the store holds unchanged is present.  A row whose id the
    store holds with other values, or that breaks another rule, is rejected
    and written to the rejects below ``work``; the others are appended to the
    store there.  Returns every row's outcome and broken rules.
    """
    work = work or work_dir(spark, "restore_exported_readings")
    export = read_table(spark, root, "weather_data_recent")
    columns = export.columns
    stored = [t.select(*columns) for t in (read_table(spark, root, "weather_data"), stored_rows(spark, f"{work}/store", "weather_data")) if t is not None]
    known = stored[0] if len(stored) == 1 else stored[0].unionByName(stored[1])
    taken = check_primary_key(export, known).select(F.col("id").alias("_taken"))
    low, high = export.agg(F.min("id"), F.max("id")).first()
    near = known.where(F.col("id").between(F.lit(low), F.lit(high)))
    compared = export.alias("e").join(near.alias("k"), F.col("e.id") == F.col("k.id"), "left") \
        .select("e.*", (F.col("k.id").isNotNull() & _same("e", "k", columns)).alias("_present"))
    checked = check_readings(compared, read_table(spark, root, "weather_stations")).join(taken, F.col("id") == F.col("_taken"), "left")
    rules = F.concat(F.when(F.col("_taken").isNotNull(), F.array(F.lit("id_unique"))).otherwise(F.array()), "rules")
    judged = _written(checked.withColumn("rules", F.when(F.col("_present"), F.array().cast("array<string>")).otherwise(rules)).drop("_taken"), work, "judged")
    append_rows(judged.where(~F.col("_present") & (F.size("rules") == 0)), f"{work}/store", "weather_data")
    write_rejects(judged.drop("_present"), f"{work}/rejects")
    outcome = F.when(F.col("_present"), "present").when(F.size("rules") > 0, "rejected").otherwise("restored")
    return judged.select("id", *PAIR, outcome.alias("outcome"), "rules")


def _day_digests(readings: DataFrame, name: str) -> DataFrame:
    """Per station and day, a digest of its distinct readings."""
    # Hashes pass over nulls, so the places of the nulls are hashed too.
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in MEASURE_COLUMNS])
    rows = readings.select("station_id", F.to_date("record_time").alias("day"),
                           F.xxhash64("record_time", *MEASURE_COLUMNS, missing).alias("_row")).distinct()
    return rows.groupBy("station_id", "day").agg(F.struct(F.count("*"), F.bit_xor("_row"), F.sum(F.shiftright("_row", 16))).alias(name))


def differing_days(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Stations and days whose stored readings are not exactly those sent."""
    days = _day_digests(stored, "_stored").join(_day_digests(sent, "_sent"), ["station_id", "day"])
    return days.where(F.col("_stored") != F.col("_sent")).select("station_id", "day")


def corrections(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Stored readings that equal no reading sent for their station and time, with the values of the first sent."""
    days = differing_days(stored, sent)
    suspect, source = (df.withColumn("day", F.to_date("record_time")).join(days, ["station_id", "day"], "left_semi").drop("day")
                       for df in (stored, sent))
    pair = (F.col("s.station_id") == F.col("m.station_id")) & (F.col("s.record_time") == F.col("m.record_time"))
    damaged = suspect.alias("s").join(source.alias("m"), pair & _same("s", "m", MEASURE_COLUMNS), "left_anti")
    first = first_by(source, PAIR, [F.col(c) for c in POSITION], many_keys=True)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")), c) for c in MEASURE_COLUMNS]))
    return damaged.alias("s").join(first.alias("m"), pair).select(
        "s.id", "s.station_id", "s.record_time", *[f"m.{c}" for c in POSITION], differing.alias("differing"), *[f"m.{c}" for c in MEASURE_COLUMNS])


def _sent_readings(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Readings of all messages with a station, each with its place on the topic."""
    readings = positioned_readings(spark, root).where(F.col("station_id").isNotNull())
    return _written(readings.withColumn("station_id", F.col("station_id").cast("bigint")), work, "sent")


def stored_reading_corrections(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Readings of the recent export that were damaged after loading, with the values their messages carry.

    Digests per station and day are compared first, and single readings only
    on days where they differ.
    """
    work = work or work_dir(spark, "stored_reading_corrections")
    return corrections(read_table(spark, root, "weather_data_recent"), _sent_readings(spark, root, work))


def apply_reading_corrections(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Repair damaged readings in the store, in place, with the values their messages carry.

    The store lies below ``work``; the first run fills it with the recent
    export.  Only record dates with damaged readings are rewritten.  Returns
    the repaired readings as the store holds them afterwards, and which of
    their columns changed; a further run finds nothing left to repair.
    """
    work = work or work_dir(spark, "apply_reading_corrections")
    store = f"{work}/store"
    if stored_rows(spark, store, "weather_data") is None:
        append_rows(read_table(spark, root, "weather_data_recent"), store, "weather_data")
    found = _written(corrections(stored_rows(spark, store, "weather_data"), _sent_readings(spark, root, work)), work, "corrections")
    correct_readings(found, store, work)
    repaired = on_dates(stored_rows(spark, store, "weather_data"), record_dates(found))
    return repaired.join(found.select("id", "differing"), "id").select("id", *PAIR, "differing", *MEASURE_COLUMNS)


def json_text(text: Column, spark: SparkSession) -> Column:
    """JSON text written one way: sorted keys, the last of repeated ones, no spaces, equal escapes."""
    with last_key_wins(spark):
        return F.to_json(sole_value(text))


def _state(matches: DataFrame, name: str) -> DataFrame:
    """Per response, ``same`` if any match is the same, else ``different``."""
    return matches.groupBy("response_id").agg(F.when(F.max("same"), "same").otherwise("different").alias(name))


def trace_fetched_observations(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """What became of every fetched observation in the archive, on the topic and in the store.

    Each copy is the same, different or missing; a reading that breaks a rule
    of the store is rejected instead of missing.  Only the copies of fetched
    observations are compared.
    """
    work = work or work_dir(spark, "trace_fetched_observations")
    fetched = observations(responses(spark, root)).where("record_time IS NOT NULL")
    fetched = _written(fetched.select("response_id", "station_id", "record_time", "archive_key", "message",
                                      parse_record_time(F.col("record_time")).alias("time")), work, "fetched")
    message = fetched.select("response_id", "station_id", "time", "archive_key", json_text(F.col("message"), spark).alias("_json"))

    objects = archive(spark, root).select("object_key", "body").join(message, F.col("object_key") == F.col("archive_key"))
    archived = objects.select("response_id", F.coalesce(json_text(F.col("body"), spark) == F.col("_json"), F.lit(False)).alias("same"))

    sent = positioned_readings(spark, root, extra=("value",)).select(F.col("station_id").alias("_station"), F.col("record_time").alias("_time"), "value")
    sent = sent.join(message, (F.col("_station").cast("bigint") == F.col("station_id")) & (F.col("_time") == F.col("time")))
    published = sent.select("response_id", F.coalesce(json_text(utf8_text(F.col("value")), spark) == F.col("_json"), F.lit(False)).alias("same"))

    typed = check_readings(text_readings(fetched, "message", keep=("response_id",)), read_table(spark, root, "weather_stations"))
    typed = _written(typed.withColumn("station_id", F.col("station_id").cast("bigint")), work, "typed")
    pair = (F.col("s.station_id") == F.col("t.station_id")) & (F.col("s.record_time") == F.col("t.record_time"))
    stored = read_table(spark, root, "weather_data_recent").alias("s").join(typed.alias("t"), pair) \
        .select("response_id", _same("s", "t", MEASURE_COLUMNS).alias("same"))

    broken = typed.select("response_id", (F.size("rules") > 0).alias("_broken"))
    out = fetched.join(_state(archived, "archive_state"), "response_id", "left").join(_state(published, "topic_state"), "response_id", "left") \
        .join(_state(stored, "store_state"), "response_id", "left").join(broken, "response_id", "left")
    missing = F.lit("missing")
    return out.select("response_id", "station_id", "record_time", F.coalesce("archive_state", missing).alias("archive_state"),
                      F.coalesce("topic_state", missing).alias("topic_state"),
                      F.coalesce("store_state", F.when(F.col("_broken"), "rejected"), missing).alias("store_state"))
