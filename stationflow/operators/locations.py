"""The location model: stations in cities, cities in countries, countries in continents.

Staging extracts can carry an id on several rows.  The resolution rule picks
one row per id: the one whose name is smallest in code-point order, NULL
names last, remaining columns breaking ties.  The resolved chain has one row
per station, so it is a dimension-sized table that joins to readings by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.names import folded_name
from stationflow.operators.ranking import first_by

NAME_COLUMNS = {
    "weather_stations": "station_name",
    "cities": "city_name",
    "countries": "country_name",
    "continents": "continent",
}


def resolve_ids(df: DataFrame, name_col: str) -> DataFrame:
    """One row per non-NULL id by the resolution rule."""
    others = [c for c in df.columns if c not in ("id", name_col)]
    order = [F.col(name_col).isNull(), F.col(name_col), *[F.col(c) for c in others]]
    return first_by(df.where(F.col("id").isNotNull()), ["id"], order)


def location_chain(stations: DataFrame, cities: DataFrame, countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Per resolved station id: its names and the ids and names above it.

    An id that is NULL or matches no row leaves that level's name, and every
    id and name above it, NULL.
    """
    st = resolve_ids(stations, "station_name").select(
        F.col("id").alias("station_id"), "station_name", "city_id")
    ci = resolve_ids(cities, "city_name").select(
        F.col("id").alias("city_id"), "city_name", "country_id")
    co = resolve_ids(countries, "country_name").select(
        F.col("id").alias("country_id"), "country_name", "continent_id")
    cn = resolve_ids(continents, "continent").select(F.col("id").alias("continent_id"), "continent")
    return (
        st.join(ci, "city_id", "left")
        .join(co, "country_id", "left")
        .join(cn, "continent_id", "left")
        .select("station_id", "station_name", "city_id", "city_name", "country_id", "country_name",
                "continent_id", "continent")
    )


def with_locations(df: DataFrame, chain: DataFrame, station_col: str = "station_id") -> DataFrame:
    """``df`` with the chain's columns for its station (NULL when the station is unknown)."""
    right = chain.withColumnRenamed("station_id", "_chain_station")
    return df.join(right, df[station_col] == F.col("_chain_station"), "left").drop("_chain_station")


def match_name(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` equals ``text`` ignoring case and accents; NULL never matches."""
    return df.where(folded_name(F.col(column)) == folded_name(F.lit(text)))
