"""The JDBC sink appends readings by column name (embedded in-memory Derby, no server)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stationflow.plans import topic
from stationflow.sinks.jdbc import append_jdbc
from stationflow.streaming.runner import run_to_end
from stationflow.streaming.topic import start_readings_to_jdbc, topic_stream
from tests.conftest import data_root

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_jdbc_round_trip(spark):
    readings = topic.topic_to_readings(spark, os.path.join(data_root(), "sf0.01"))
    url = "jdbc:derby:memory:stationflow_readings;create=true"
    append_jdbc(readings, url, "weather_data", DERBY, batch_size=500, num_partitions=2)
    append_jdbc(readings, url, "weather_data", DERBY, batch_size=500, num_partitions=2)
    back = spark.read.jdbc(url, "weather_data", properties=DERBY)
    assert back.count() == 2 * readings.count()
    first = back.groupBy("station_id", "record_time").count().agg(F.max("count")).first()[0]
    assert first >= 2
    assert set(back.columns) == set(readings.columns)


def test_stream_to_jdbc(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    url = "jdbc:derby:memory:stationflow_stream;create=true"
    ck = str(tmp_path / "ck")
    records = topic_stream(spark, f"{root}/topic_records.parquet", ck, starting="earliest")
    run_to_end(start_readings_to_jdbc(records, url, "weather_data", DERBY, ck, trigger="availableNow"))
    records = topic_stream(spark, f"{root}/topic_records.parquet", ck, starting="earliest")
    run_to_end(start_readings_to_jdbc(records, url, "weather_data", DERBY, ck, trigger="availableNow"))
    back = spark.read.jdbc(url, "weather_data", properties=DERBY)
    assert back.count() == topic.topic_to_readings(spark, root).count()
