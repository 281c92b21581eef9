"""Jobs that check readings and dimensions against the store's rules and load them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.ranking import first_by
from stationflow.operators.rules import (
    check_primary_key,
    foreign_key_rule,
    length_rules,
    repeated_ids,
    rule_list,
    table_rules,
    with_key_flag,
)
from stationflow.plans.topic import POSITION, positioned_readings
from stationflow.schemas import DIMENSION_TABLES, READING_COLUMNS, STORE_TABLES
from stationflow.session import run_folder, work_dir
from stationflow.sinks.store import append_rows, on_dates, record_dates, stored_rows, with_new_ids, write_rejects
from stationflow.sources.tables import read_table, table_path

VALIDATION_COLUMNS = [*POSITION, "station_id", "record_time", "winddir16point", "icon_url", "rules"]


def check_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with ``rules``: the store rules each breaks, in rule order.

    The station ids are reduced to distinct values and broadcast when small,
    so the readings are never shuffled for the foreign-key check.
    """
    flagged = with_key_flag(readings, "station_id", stations, "_station_known")
    rules = [
        ("station_id_not_null", F.col("station_id").isNull()),
        *length_rules(STORE_TABLES["weather_data"]["lengths"]),
        foreign_key_rule("station_id", "_station_known"),
    ]
    return flagged.withColumn("rules", rule_list(rules)).drop("_station_known")


def validated_readings(spark: SparkSession, root: str) -> DataFrame:
    return check_readings(positioned_readings(spark, root), read_table(spark, root, "weather_stations"))


def accepted_readings(spark: SparkSession, root: str) -> DataFrame:
    return validated_readings(spark, root).where(F.size("rules") == 0).drop("rules")


def checked_readings(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The topic's readings with the rules they break, parsed once and written; rejects get their own output."""
    path = run_folder(work, "checked")
    validated_readings(spark, root).write.parquet(path)
    checked = spark.read.parquet(path)
    write_rejects(checked, f"{work}/rejects")
    return checked


def max_stored_id(*tables: DataFrame | None) -> int:
    """The largest id in the given tables (0 if they are empty): one aggregate row each."""
    return max(int(t.agg(F.max("id")).first()[0] or 0) for t in tables if t is not None)


def _append(spark: SparkSession, root: str, rows: DataFrame, work: str) -> DataFrame:
    """Append readings to the store below ``work`` with ids after all stored ones; returns them with their ids."""
    start = max_stored_id(read_table(spark, root, "weather_data"), stored_rows(spark, f"{work}/store", "weather_data"))
    numbered = with_new_ids(rows, start, ["record_time", *POSITION], work)
    append_rows(numbered, f"{work}/store", "weather_data")
    return numbered


def validate_readings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every topic reading with the names of the store rules it breaks; empty means accepted.

    Accepted readings are appended to ``weather_data`` below ``work`` and
    rejected ones written to its rejects, so a bad row never stops the job.
    """
    work = work or work_dir(spark, "validate_readings")
    checked = checked_readings(spark, root, work)
    _append(spark, root, checked.where(F.size("rules") == 0), work)
    return checked.select(*VALIDATION_COLUMNS)


def load_readings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append the accepted readings to ``weather_data`` below ``work``; returns them with their new ids."""
    work = work or work_dir(spark, "load_readings")
    accepted = checked_readings(spark, root, work).where(F.size("rules") == 0)
    return _append(spark, root, accepted, work).select("id", *READING_COLUMNS)


def not_stored(readings: DataFrame, *tables: DataFrame | None) -> DataFrame:
    """Readings whose station and time no stored table holds; only their record dates are looked up."""
    dates = record_dates(readings)
    known = reduce(DataFrame.unionByName, [on_dates(t, dates).select("station_id", "record_time") for t in tables if t is not None]) \
        .select(F.col("station_id").alias("_station"), F.col("record_time").alias("_time"))
    same = (F.col("station_id").cast("bigint") == F.col("_station")) & (F.col("record_time") == F.col("_time"))
    return readings.join(known, same, "left_anti")


def merge_new_readings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append the accepted readings whose station and time are not stored yet, one per pair.

    Readings that an earlier run appended below the same ``work`` count as
    stored, so a replay of the topic adds nothing.
    """
    work = work or work_dir(spark, "merge_new_readings")
    pair = ["station_id", "record_time"]
    accepted = checked_readings(spark, root, work).where(F.size("rules") == 0).drop("rules")
    missing = not_stored(accepted, read_table(spark, root, "weather_data"), stored_rows(spark, f"{work}/store", "weather_data"))
    new = first_by(missing, pair, [F.col("partition"), F.col("offset")], many_keys=True)
    return _append(spark, root, new, work).select(*pair, *POSITION, *READING_COLUMNS[2:])


def checked_dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each dimension table with ``rules``: the store rules that a row breaks."""
    out = {}
    for name in DIMENSION_TABLES:
        rules, parents = table_rules(name)
        flagged = tables[name]
        for column, parent in parents.items():
            flagged = with_key_flag(flagged, column, tables[parent], f"_{column}_known")
            rules.append(foreign_key_rule(column, f"_{column}_known"))
        repeated = repeated_ids(tables[name]).select(F.col("id").alias("_repeated"))
        flagged = flagged.join(repeated, F.col("id").eqNullSafe(F.col("_repeated")), "left")
        rules.append(("id_unique", F.col("_repeated").isNotNull()))
        out[name] = flagged.withColumn("rules", rule_list(rules)).select(*tables[name].columns, "rules")
    return out


def broken_rules(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, id, rule) that a checked table breaks."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "id", F.explode("rules").alias("rule")) for name, df in checked.items()]).distinct()


def load_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in DIMENSION_TABLES}


def validate_dimensions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every broken not-null, length, primary-key and foreign-key rule of the five dimension tables.

    Rows without a broken rule are stored per table below ``work``, unless an
    earlier run did so; the others go to its rejects with the names of their
    rules.
    """
    work = work or work_dir(spark, "validate_dimensions")
    checked, folder = {}, run_folder(work, "checked")
    for name, rows in checked_dimensions(load_dimensions(spark, root)).items():
        path = f"{folder}/{name}"
        rows.write.parquet(path)
        checked[name] = spark.read.parquet(path)
        good = checked[name].where(F.size("rules") == 0)
        taken = check_primary_key(good, stored_rows(spark, f"{work}/store", name))
        append_rows(good.join(taken, "id", "left_anti"), f"{work}/store", name)
        write_rejects(checked[name], f"{work}/rejects/{name}")
    return broken_rules(checked)


# Location and station tables, parents first: the column that names a row and the one that holds its parent.
LOCATION_TABLES = {
    "continents": ("continent", None),
    "countries": ("country_name", "continent_id"),
    "cities": ("city_name", "country_id"),
    "weather_stations": ("station_name", "city_id"),
    "station_operation": ("operation_type", "station_id"),
}


def load_location_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Store the location and station tables, parents first, so that all that is stored keeps every rule.

    A row is loaded when it breaks no not-null or length rule and its parent
    is stored; of several rows with one id, the one with the smallest name
    and parent is.  Ids that an earlier run stored below ``work`` stay as
    they are.  Rows not loaded go to the rejects with the reasons.  Returns
    all ids that the store then holds.
    """
    work = work or work_dir(spark, "load_location_tables")
    loaded = []
    for table, (name, parent) in LOCATION_TABLES.items():
        rules, _ = table_rules(table)
        rows = read_table(spark, root, table).distinct()
        if parent:
            rows = with_key_flag(rows, parent, loaded[-1], "_stored")
            rules.append(("parent_not_stored", F.col(parent).isNotNull() & ~F.col("_stored")))
        path = f"{run_folder(work, 'checked')}/{table}"
        rows.withColumn("rules", rule_list(rules)).drop("_stored").write.parquet(path)
        checked = spark.read.parquet(path)
        before = stored_rows(spark, f"{work}/store", table)
        good = checked.where((F.size("rules") == 0) & F.col("id").isNotNull())
        others = [F.col(c) for c in good.columns if c not in ("id", "rules", name, parent)]
        order = [F.col(name), *([F.col(parent)] if parent else []), *others]
        chosen = first_by(good.drop("rules"), ["id"], order).select(*good.drop("rules").columns)
        new = chosen if before is None else chosen.join(before, "id", "left_anti")
        new.write.parquet(f"{path}-new")
        new = spark.read.parquet(f"{path}-new")
        append_rows(new, f"{work}/store", table)
        repeated = good.drop("rules").exceptAll(new).withColumn("rules", F.array(F.lit("id_already_stored")))
        write_rejects(checked.where((F.size("rules") > 0) | F.col("id").isNull()).unionByName(repeated), f"{work}/rejects/{table}")
        loaded.append(spark.read.parquet(table_path(f"{work}/store", table)))
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("table_name"), "id", F.col(name).alias("name"),
                  (F.col(parent) if parent else F.lit(None)).cast("bigint").alias("parent_id"))
        for df, (table, (name, parent)) in zip(loaded, LOCATION_TABLES.items(), strict=True)])
