"""Jobs that join readings and operations to the location model and operations log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.names import folded_name, trimmed
from stationflow.functions.time import hour_of
from stationflow.operators.locations import NAME_COLUMNS, location_chain, match_name, with_locations
from stationflow.operators.ranking import first_by, top_k
from stationflow.operators.series import hourly_series, unique_readings
from stationflow.session import run_folder, work_dir
from stationflow.sources.tables import read_table, table_path

# Location tables from the top down, with the column that names the place above.
PARENTS = {"continents": None, "countries": "continent_id", "cities": "country_id", "weather_stations": "city_id"}

STATUS_TYPES = ("INSTALL", "REACTIVATE", "DECOMMISSION")


def chain(spark: SparkSession, root: str) -> DataFrame:
    return location_chain(*(read_table(spark, root, n) for n in
                            ("weather_stations", "cities", "countries", "continents")))


def readings_with_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading with its station, city, country and continent ids and names."""
    w = read_table(spark, root, "weather_data").select("id", "station_id", "record_time")
    return with_locations(w, chain(spark, root)).select(
        "id", "station_id", "record_time", "station_name", "city_id", "city_name", "country_id",
        "country_name", "continent_id", "continent")


def hottest_readings_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` hottest stored readings of each resolved country, ties to the smaller id."""
    u = unique_readings(read_table(spark, root, "weather_data"), ["temp_c"]).where(F.col("temp_c").isNotNull()) \
        .select("id", "station_id", "record_time", "temp_c")
    located = with_locations(u, chain(spark, root).select("station_id", "country_id")) \
        .where(F.col("country_id").isNotNull())
    ranked = top_k(located, ["country_id"], [F.col("temp_c").desc(), F.col("id")], k, salt_on=["id"])
    return ranked.select("country_id", F.col("rank").cast("int"), "id", "station_id", "record_time", "temp_c")


def monthly_location_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Readings and mean temperature per month at country, continent and all-location level."""
    u = unique_readings(read_table(spark, root, "weather_data"), ["temp_c"]).select(
        "station_id", "record_time", "temp_c")
    located = with_locations(u, chain(spark, root).select("station_id", "country_id", "continent_id"))
    located = located.withColumn("month", F.trunc("record_time", "month"))
    agg = located.groupingSets(
        [["continent_id", "country_id", "month"], ["continent_id", "month"], ["month"]],
        "continent_id", "country_id", "month",
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temp_c").cast("double")).alias("avg_temp_c"),
        F.grouping_id("continent_id", "country_id", "month").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 2, "continent").otherwise("all")
    return agg.select(level.alias("level"), "continent_id", "country_id", "month", "readings", "avg_temp_c")


def operations(spark: SparkSession, root: str) -> DataFrame:
    """Logged operations with a date and a type; type trimmed and upper-cased, repeats removed."""
    ops = read_table(spark, root, "station_operation").where(
        F.col("operation_date").isNotNull() & F.col("operation_type").isNotNull())
    return ops.select("id", "station_id", F.upper(trimmed(F.col("operation_type"))).alias("operation_type"),
                      "operation_date").distinct()


def operation_intervals(ops: DataFrame) -> DataFrame:
    """Per station, each operation date's winning operation and the date the next one starts.

    On a date with several operations the largest id wins.  The table has one
    row per station and operation date, a size the operations log bounds.
    """
    daily = first_by(ops, ["station_id", "operation_date"], [F.col("id")], largest=True)
    w = Window.partitionBy("station_id").orderBy("operation_date")
    return daily.withColumn("_until", F.lead("operation_date").over(w))


def as_of_operation(readings: DataFrame, ops: DataFrame) -> DataFrame:
    """Readings with the station's latest operation on or before the reading's date.

    The operation is found once for each day on which a station reports, and
    joined to that day's readings, so no key holds more than a station-day.
    """
    iv = operation_intervals(ops).select(
        F.col("station_id").alias("_op_station"), F.col("id").alias("operation_id"),
        "operation_type", "operation_date", "_until")
    dated = readings.withColumn("_day", F.to_date("record_time"))
    days = dated.select("station_id", "_day").distinct()
    status = days.join(
        iv, (F.col("station_id") == F.col("_op_station")) & (F.col("operation_date") <= F.col("_day"))
        & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))).drop("_op_station", "_until")
    return dated.join(status, ["station_id", "_day"], "left").drop("_day")


def station_status_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading with its station's latest logged operation on or before its date."""
    w = read_table(spark, root, "weather_data").select("id", "station_id", "record_time")
    return as_of_operation(w, operations(spark, root)).select(
        "id", "station_id", "record_time", "operation_id", "operation_type", "operation_date")


def readings_outside_operation(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings taken before any install or after a decommission of their station."""
    w = read_table(spark, root, "weather_data").select("id", "station_id", "record_time")
    status = operations(spark, root).where(F.col("operation_type").isin(*STATUS_TYPES))
    s = as_of_operation(w, status)
    reason = F.when(F.col("operation_id").isNull(), "before_install") \
        .when(F.col("operation_type") == "DECOMMISSION", "after_decommission")
    return s.select("id", "station_id", "record_time", reason.alias("reason")).where(F.col("reason").isNotNull())


def operations_with_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct logged operations per resolved country, operation type and month."""
    ops = operations(spark, root)
    located = with_locations(ops, chain(spark, root).select("station_id", "country_id"))
    return located.groupBy("country_id", "operation_type", F.trunc("operation_date", "month").alias("month")) \
        .agg(F.countDistinct("id").alias("operations"))


def station_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every station with its resolved names, reporting span, reading count and last operation."""
    ids = read_table(spark, root, "weather_stations").select(F.col("id").alias("station_id")) \
        .where(F.col("station_id").isNotNull()).distinct()
    names = chain(spark, root).select("station_id", "station_name", "city_name", "country_name")
    w = read_table(spark, root, "weather_data").select("station_id", "record_time")
    span = w.groupBy("station_id").agg(
        F.min("record_time").alias("first_reading"), F.max("record_time").alias("last_reading"),
        F.countDistinct("record_time").alias("readings"))
    last_op = first_by(operations(spark, root), ["station_id"], [F.col("operation_date"), F.col("id")],
                       columns=["operation_type"], largest=True).withColumnRenamed("operation_type", "last_operation_type")
    out = ids.join(names, "station_id", "left").join(span, "station_id", "left").join(last_op, "station_id", "left")
    return out.select("station_id", "station_name", "city_name", "country_name", "first_reading", "last_reading",
                      F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "last_operation_type")


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings whose station id is in no station row."""
    stations = read_table(spark, root, "weather_stations").select(F.col("id").alias("station_id")).distinct()
    w = read_table(spark, root, "weather_data").select("id", "station_id", "record_time")
    return w.join(stations, "station_id", "left_anti").select("id", "station_id", "record_time")


def match_location_names(spark: SparkSession, root: str, text: str = "VESMARQUAY") -> DataFrame:
    """Cities whose name equals ``text`` ignoring case and accents."""
    cities = read_table(spark, root, "cities")
    return match_name(cities, "city_name", text).select("id", "country_id", "city_name").distinct()


def duplicate_location_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of city ids in one country whose trimmed names match ignoring case and accents.

    Cities are reduced to distinct (country, id, folded name) and joined on
    the folded name inside the country, so only same-name ids ever meet.
    """
    cities = read_table(spark, root, "cities").where(
        F.col("city_name").isNotNull() & F.col("country_id").isNotNull())
    keyed = cities.select("country_id", "id", folded_name(F.col("city_name"), trim=True).alias("_name")).distinct()
    a = keyed.select("country_id", F.col("id").alias("city_id"), "_name")
    b = keyed.select("country_id", F.col("id").alias("other_city_id"), "_name")
    return a.join(b, ["country_id", "_name"]).where(F.col("city_id") < F.col("other_city_id")) \
        .select("country_id", "city_id", "other_city_id").distinct()


def station_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids in the location tables whose rows disagree on name or parent, with the row that resolution keeps."""
    parts = []
    for table, parent in PARENTS.items():
        rows = read_table(spark, root, table).select(
            F.lit(table).alias("table_name"), "id", F.col(NAME_COLUMNS[table]).alias("name"),
            (F.col(parent) if parent else F.lit(None)).cast("bigint").alias("parent"))
        parts.append(rows)
    first = F.min(F.struct(F.col("name").isNull(), "name", F.col("parent").isNull(), "parent"))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "id").agg(
        F.countDistinct(F.struct("name")).alias("names"), F.countDistinct(F.struct("parent")).alias("parents"),
        first["name"].alias("kept_name"), first["parent"].alias("kept_parent_id"),
    ).where("names > 1 OR parents > 1")


def station_availability_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month, the share of its hours in operation that have a stored reading.

    Hours count from the first to the last reading of the whole network, two
    values read to bound the calendar.
    """
    weather = read_table(spark, root, "weather_data")
    hours = weather.select("station_id", hour_of(F.col("record_time")).alias("hour")).distinct()
    bounds = [F.lit(str(b)).cast("timestamp_ntz") for b in weather.agg(F.min("record_time"), F.max("record_time")).first() if b is not None]
    status = operation_intervals(operations(spark, root).where(F.col("operation_type").isin(*STATUS_TYPES)))
    stations = read_table(spark, root, "weather_stations").select(F.col("id").alias("station_id")).distinct()
    active = status.where("operation_type <> 'DECOMMISSION'").join(stations, "station_id")
    start, end = (hour_of(b) for b in bounds) if bounds else [F.lit(None).cast("timestamp_ntz")] * 2
    first, last = F.greatest("operation_date", F.to_date(start)), F.least(F.coalesce(F.date_sub("_until", 1), F.to_date(end)), F.to_date(end))
    days = active.where(first <= last).select("station_id", F.explode(F.sequence(first, last)).alias("day"))
    covered = hours.groupBy("station_id", F.to_date("hour").alias("day")).agg(F.count("*").alias("covered"))
    whole = F.when(F.col("day") == F.to_date(end), F.hour(end) + 1).otherwise(24) - F.when(F.col("day") == F.to_date(start), F.hour(start)).otherwise(0)
    monthly = days.join(covered, ["station_id", "day"], "left").groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.sum(whole).cast("bigint").alias("expected_hours"), F.coalesce(F.sum("covered"), F.lit(0)).alias("covered_hours"))
    return monthly.withColumn("availability", F.col("covered_hours") / F.col("expected_hours"))


def _city_temperatures(series: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The measured hours of stations in a city, and each city's sum and number of them per hour."""
    measured = series.where("temp_c IS NOT NULL").select("station_id", "hour", F.col("temp_c").cast("bigint").alias("temp_c"))
    located = with_locations(measured, cities).where("city_id IS NOT NULL")
    return located, located.groupBy("city_id", "hour").agg(F.sum("temp_c").alias("total"), F.count("*").alias("stations"))


def neighbour_temperature_bias(spark: SparkSession, root: str) -> DataFrame:
    """How much warmer each station reads than the others of its city, month by month.

    City and hour sums, less the station's own value, give the neighbours'
    mean without pairing stations.
    """
    series = hourly_series(read_table(spark, root, "weather_data"), ["temp_c"])
    return _bias(*_city_temperatures(series, chain(spark, root).select("station_id", "city_id")))


def _bias(located: DataFrame, city: DataFrame) -> DataFrame:
    city = city.where("stations > 1")
    difference = F.col("temp_c") - (F.col("total") - F.col("temp_c")) / (F.col("stations") - 1)
    return located.join(city, ["city_id", "hour"]).groupBy("station_id", F.trunc("hour", "month").alias("month")).agg(
        F.count("*").alias("hours"), F.avg(difference).alias("mean_difference"))


def complete_hourly_temperatures(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every station's hourly temperatures from its first to its last reading, without gaps where neighbours can fill them.

    A missing hour between two measured ones is interpolated.  Longer gaps
    take the mean of the city's other stations, moved by how much warmer this
    station reads than they do in that month.  Estimates rest on measured
    values only.
    """
    path = run_folder(work or work_dir(spark, "complete_hourly_temperatures"), "series")
    hourly_series(read_table(spark, root, "weather_data"), ["temp_c"]).select("station_id", "hour", "temp_c").write.parquet(path)
    series = spark.read.parquet(path)
    cities = chain(spark, root).select("station_id", "city_id")
    located, city = _city_temperatures(series, cities)

    span = series.groupBy("station_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    days = span.select("*", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    hour = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.day("day"), F.col("h"), F.lit(0), F.lit(0))
    hours = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select("station_id", hour.alias("hour"), "first", "last") \
        .where(F.col("hour").between(F.col("first"), F.col("last"))).drop("first", "last")

    around = [series.where("temp_c IS NOT NULL").select("station_id", (F.col("hour") + F.expr(f"INTERVAL {step} HOUR")).alias("hour"), F.col("temp_c").alias(name))
              for step, name in ((1, "_before"), (-1, "_after"))]
    rows = hours.join(series.withColumn("_read", F.lit(True)), ["station_id", "hour"], "left")
    for side in around:
        rows = rows.join(side, ["station_id", "hour"], "left")
    # A station that measured nothing in an hour is not in its city's sum.
    rows = with_locations(rows, cities).withColumn("month", F.trunc("hour", "month")) \
        .join(city, ["city_id", "hour"], "left").join(_bias(located, city).drop("hours"), ["station_id", "month"], "left")
    values = {
        "measured": F.col("temp_c").cast("double"),
        "interpolated": F.when(F.col("_read").isNull(), (F.col("_before").cast("double") + F.col("_after").cast("double")) / 2),
        "neighbours": F.col("total") / F.col("stations") + F.col("mean_difference"),
    }
    source = F.coalesce(*[F.when(value.isNotNull(), name) for name, value in values.items()], F.lit("missing"))
    return rows.select("station_id", "hour", F.coalesce(*values.values()).alias("temp_c"), source.alias("source"))


def merged_locations(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The location tables with ``kept_id`` and the merged ``parent_id`` for each of their ids, from the top down.

    Ids are one place when their names match and they lie in the same merged
    place above.
    """
    out, above = {}, None
    for table, parent in PARENTS.items():
        name = NAME_COLUMNS[table]
        columns = [F.col(name), F.col(parent)] if parent else [F.col(name)]
        order = [c for column in columns for c in (column.isNull(), column)]
        others = [F.col(c) for c in tables[table].columns if c not in ("id", name, parent)]
        rows = first_by(tables[table].where("id IS NOT NULL"), ["id"], order + others)
        if parent:
            up = above.select(F.col("id").alias("_up"), F.col("kept_id").alias("_kept"))
            rows = rows.join(up, F.col(parent) == F.col("_up"), "left").withColumn("parent_id", F.coalesce("_kept", parent)).drop("_up", "_kept")
        else:
            rows = rows.withColumn("parent_id", F.lit(None).cast("bigint"))
        if table == "weather_stations":
            out[table] = rows.withColumn("kept_id", F.col("id"))
            continue
        place = Window.partitionBy("parent_id", folded_name(F.col(name), trim=True))
        known = F.col(name).isNotNull() & (F.col("parent_id").isNotNull() if parent else F.lit(True))
        out[table] = above = rows.withColumn("kept_id", F.when(known, F.min("id").over(place)).otherwise(F.col("id")))
    return out


def merge_duplicate_locations(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge places that the location tables hold under several ids, and repoint everything below them.

    The merged tables are written below ``work``, one row per kept id.
    Returns every id with the id it is kept under and its parent's.
    """
    folder = run_folder(work or work_dir(spark, "merge_duplicate_locations"), "merged")
    merged = merged_locations({table: read_table(spark, root, table) for table in PARENTS})
    parts = []
    for table, parent in PARENTS.items():
        kept = merged[table].where("id = kept_id")
        kept = kept.withColumn(parent, F.col("parent_id")) if parent else kept
        kept.select(*read_table(spark, root, table).columns).write.parquet(table_path(folder, table))
        parts.append(merged[table].select(F.lit(table).alias("table_name"), "id", "kept_id", "parent_id"))
    return reduce(DataFrame.unionByName, parts)
