"""DuckDB SQL stating what the history jobs return, over tables registered as views.

Used by the tests to check the Spark jobs on small tables.
"""

_UNIQUE = """u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, record_time ORDER BY id) AS rn FROM weather_data
  ) WHERE rn = 1
)"""

_SERIES = """s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, date_trunc('hour', record_time) AS hour,
           row_number() OVER (PARTITION BY station_id, date_trunc('hour', record_time) ORDER BY record_time, id) AS rn
    FROM weather_data
  ) WHERE rn = 1
)"""

DAILY_STATION_SUMMARY = f"""
WITH {_UNIQUE}
SELECT station_id, CAST(record_time AS DATE) AS day, count(*) AS readings,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(CAST(temp_c AS DOUBLE)) AS avg_temp_c,
       sum(CAST(precipMM AS DOUBLE)) AS total_precip_mm, max(windspeed_kmph) AS max_wind_kmph
FROM u GROUP BY 1, 2
"""

DEGREE_DAYS_DAILY = f"""
WITH {_UNIQUE}, d AS (
  SELECT station_id, CAST(record_time AS DATE) AS day, avg(CAST(temp_c AS DOUBLE)) AS mean_temp_c
  FROM u WHERE temp_c IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, day, mean_temp_c, greatest(0.0, 18.0 - mean_temp_c) AS heating_degree_days,
       greatest(0.0, mean_temp_c - 18.0) AS cooling_degree_days
FROM d
"""

STATION_HOURLY_COVERAGE = """
SELECT station_id, CAST(record_time AS DATE) AS day, CAST(count(DISTINCT hour(record_time)) AS INTEGER) AS hours_covered,
       count(DISTINCT record_time) AS readings
FROM weather_data GROUP BY 1, 2
"""

LATEST_READING_PER_STATION = """
SELECT station_id, id, record_time, temp_c, temp_f, precipMM, pressure, icon_url FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY record_time DESC, id DESC) AS rn FROM weather_data
) WHERE rn = 1
"""

HISTORY_READING_DUPLICATES = """
SELECT station_id, record_time, list(id ORDER BY id) AS ids, count(*) AS copies,
       count(DISTINCT (temp_c, temp_f, windspeed_kmph, windspeed_mile, winddir_degree, winddir16point, precipMM,
                       pressure, visibility, cloud_cover, uv_index, icon_url)) = 1 AS identical
FROM weather_data GROUP BY 1, 2 HAVING count(*) > 1
"""

TEMPERATURE_UNIT_MISMATCH = """
SELECT id, station_id, record_time, temp_c, temp_f,
       CAST(temp_f AS DOUBLE) - (CAST(temp_c AS DOUBLE) * 1.8 + 32.0) AS gap_f
FROM weather_data
WHERE temp_c IS NOT NULL AND temp_f IS NOT NULL
  AND abs(CAST(temp_f AS DOUBLE) - (CAST(temp_c AS DOUBLE) * 1.8 + 32.0)) > 2
"""

_FIELDS = ["temp_c", "temp_f", "windspeed_kmph", "windspeed_mile", "winddir_degree", "winddir16point",
           "precipMM", "pressure", "visibility", "cloud_cover", "uv_index", "icon_url"]

FIELD_COMPLETENESS = "\nUNION ALL\n".join(
    f"SELECT station_id, '{c}' AS column_name, count(*) AS \"rows\", "
    f"CAST(count({c}) AS DOUBLE) / count(*) AS filled_share FROM weather_data GROUP BY station_id"
    for c in _FIELDS
)

WIND_DIRECTION_DISTRIBUTION = f"""
WITH {_UNIQUE}, c AS (SELECT station_id, winddir16point, count(*) AS readings FROM u GROUP BY 1, 2)
SELECT station_id, winddir16point, readings,
       readings / sum(readings) OVER (PARTITION BY station_id) AS share
FROM c
"""

ROLLING_24H_TEMPERATURE = f"""
WITH {_UNIQUE}
SELECT a.id, a.station_id, a.record_time, count(b.temp_c) AS readings_24h, avg(CAST(b.temp_c AS DOUBLE)) AS avg_temp_c_24h
FROM u a JOIN u b
  ON a.station_id = b.station_id AND b.record_time > a.record_time - INTERVAL 24 HOUR AND b.record_time <= a.record_time
GROUP BY a.id, a.station_id, a.record_time
"""

PRESSURE_TENDENCY_3H = f"""
WITH {_SERIES}
SELECT a.station_id, a.hour, a.pressure, CAST(a.pressure AS DOUBLE) - CAST(b.pressure AS DOUBLE) AS pressure_change
FROM s a JOIN s b ON a.station_id = b.station_id AND b.hour = a.hour - INTERVAL 3 HOUR
WHERE a.pressure IS NOT NULL AND b.pressure IS NOT NULL
"""

INTERPOLATE_MISSING_HOURS = f"""
WITH {_SERIES}
SELECT p.station_id, p.hour + INTERVAL 1 HOUR AS hour, (CAST(p.temp_c AS DOUBLE) + CAST(n.temp_c AS DOUBLE)) / 2 AS filled_temp_c
FROM s p JOIN s n ON p.station_id = n.station_id AND n.hour = p.hour + INTERVAL 2 HOUR
WHERE p.temp_c IS NOT NULL AND n.temp_c IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s m WHERE m.station_id = p.station_id AND m.hour = p.hour + INTERVAL 1 HOUR)
"""

PRECIPITATION_EVENTS = f"""
WITH {_SERIES}, w AS (
  SELECT station_id, hour, precipMM,
         epoch(hour) / 3600 - row_number() OVER (PARTITION BY station_id ORDER BY hour) AS island
  FROM s WHERE precipMM > 0
)
SELECT station_id, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS hours,
       sum(CAST(precipMM AS DOUBLE)) AS total_precip_mm
FROM w GROUP BY station_id, island
"""

STATION_OUTAGES = """
WITH t AS (SELECT DISTINCT station_id, record_time FROM weather_data),
l AS (SELECT station_id, lag(record_time) OVER (PARTITION BY station_id ORDER BY record_time) AS last_before,
             record_time AS first_after FROM t)
SELECT station_id, last_before, first_after, CAST(epoch(first_after) - epoch(last_before) AS BIGINT) AS gap_seconds
FROM l WHERE last_before IS NOT NULL AND epoch(first_after) - epoch(last_before) > 5400
"""

BACKFILL_REQUESTS = """
WITH h AS (SELECT DISTINCT station_id, date_trunc('hour', record_time) AS hour FROM weather_data),
span AS (SELECT station_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY 1),
every AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT e.station_id, e.hour AS missing_hour FROM every e
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.station_id = e.station_id AND h.hour = e.hour)
"""

TEMPERATURE_ANOMALIES = f"""
WITH {_UNIQUE}, v AS (SELECT *, hour(record_time) AS hod FROM u WHERE temp_c IS NOT NULL),
g AS (SELECT station_id, hod, avg(CAST(temp_c AS DOUBLE)) AS m, stddev_pop(CAST(temp_c AS DOUBLE)) AS sd FROM v GROUP BY 1, 2)
SELECT v.id, v.station_id, v.record_time, v.temp_c, (CAST(v.temp_c AS DOUBLE) - g.m) / g.sd AS z
FROM v JOIN g USING (station_id, hod)
WHERE g.sd > 0 AND abs((CAST(v.temp_c AS DOUBLE) - g.m) / g.sd) > 3
"""
