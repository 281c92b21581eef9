"""The provider fetcher with a stand-in transport and clock."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.request

import pytest
from pyspark.sql import functions as F

from stationflow.sources.http import HttpTransport, TokenBucket, fetch_responses
from stationflow.sources.topic import start_options

GOOD = json.dumps({"data": {"current_condition": [{"temp_C": "5"}]}})


def test_one_wait_for_all_retries(spark, tmp_path):
    requests = spark.range(40).select(
        F.col("id").alias("station_id"), F.lit("C").alias("city"), F.lit("D").alias("country"), F.col("id").cast("string").alias("q"),
        F.lit("json").alias("format"), F.lit(1).alias("num_of_days"), F.lit(3).alias("tp"), F.lit("today").alias("date"))
    seen, folder = set(), str(tmp_path)

    def transport(params):
        if int(params["q"]) % 4 == 0 and params["q"] not in seen:
            seen.add(params["q"])
            raise TimeoutError("no answer")
        return 200, GOOD

    def sleep(seconds):
        with open(f"{folder}/{dt.datetime.now().timestamp()}-{id(seen)}", "w") as f:
            f.write(str(seconds))
    fetch_responses(requests, transport, concurrency=4, sleep=sleep).withColumn("task", F.spark_partition_id()).write.parquet(f"{folder}/log")
    log = spark.read.parquet(f"{folder}/log").toPandas()
    assert log.groupby("station_id").size().to_dict() == {i: 2 if i % 4 == 0 else 1 for i in range(40)}
    assert log["task"].nunique() == 4 and log.loc[log["attempt"] == 2, "status_code"].eq(200).all()
    assert log["error"].notna().sum() == 10 and log["response_id"].is_unique
    waits = [p.read_text() for p in tmp_path.iterdir() if p.is_file()]
    assert 1 <= len(waits) <= 4 and set(waits) == {"60.0"}


def test_http_transport_keeps_the_key_out_of_the_parameters(monkeypatch):
    class Answer(io.BytesIO):
        status = 200
    opened = []
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: opened.append((url, timeout)) or Answer(GOOD.encode()))
    params = {"q": "Hà Nội,Vietnam", "format": "json"}
    # The key is made up for the test.
    assert HttpTransport("https://weather.example.invalid/v1", "made-up-key", 5)(params) == (200, GOOD)
    assert opened == [("https://weather.example.invalid/v1?q=H%C3%A0+N%E1%BB%99i%2CVietnam&format=json&key=made-up-key", 5)]
    assert "key" not in params


class Clock:
    """A clock that only sleeping moves."""

    def __init__(self):
        self.now, self.sleeps = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), []

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.sleeps.append(seconds)
        self.now += dt.timedelta(seconds=seconds)


def test_token_bucket_never_exceeds_its_rate():
    clock = Clock()
    bucket, sent = TokenBucket(2.0, 3, clock.sleep, clock), []
    for pause in [0] * 10 + [0.3] * 10 + [60] + [0] * 10:
        clock.now += dt.timedelta(seconds=pause)
        bucket.take()
        sent.append(clock.now)
    for i, start in enumerate(sent):
        for j in range(i, len(sent)):
            assert j - i + 1 <= 3 + 2.0 * (sent[j] - start).total_seconds() + 1e-3
    assert sent[9] - sent[0] < dt.timedelta(seconds=4)


def test_paced_requests_and_a_longer_wait_when_turned_away(spark, tmp_path):
    requests = spark.range(6).select(
        F.col("id").alias("station_id"), F.lit("C").alias("city"), F.lit("D").alias("country"), F.col("id").cast("string").alias("q"),
        F.lit("json").alias("format"), F.lit(1).alias("num_of_days"), F.lit(3).alias("tp"), F.lit("today").alias("date"))
    clock, calls = Clock(), []

    def transport(params):
        calls.append(params["q"])
        return (429, "slow down") if len(calls) == 3 else (200, GOOD)
    fetch_responses(requests, transport, concurrency=1, per_second=0.5, limited_delay_s=900, sleep=clock.sleep, clock=clock).write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log").toPandas().sort_values("requested_at", ignore_index=True)
    gaps = log["requested_at"].diff().dt.total_seconds().tolist()[1:]
    assert gaps == [2, 2, 900, 2, 2, 2]
    assert log["status_code"].tolist() == [200, 200, 429, 200, 200, 200, 200]
    assert sorted(log["attempt"]) == [1] * 6 + [2] and log.loc[log["attempt"] == 2, "station_id"].item() == log["station_id"][2]


def test_kafka_start_options():
    time = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    late = {"startingOffsetsByTimestampStrategy": "latest"}
    assert start_options("weather", "earliest") == {"startingOffsets": "earliest"}
    assert start_options("weather", {0: 5, 1: 7}) == {"startingOffsets": '{"weather": {"0": 5, "1": 7}}'}
    assert start_options("weather", time) == {"startingTimestamp": "1738368000000", **late}
    assert start_options("weather", {0: time}) == {"startingOffsetsByTimestamp": '{"weather": {"0": 1738368000000}}', **late}
    with pytest.raises(ValueError):
        start_options("weather", dt.datetime(2025, 2, 1))
