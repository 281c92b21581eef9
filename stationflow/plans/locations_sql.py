"""DuckDB SQL stating what the location and operations jobs return.

Used by the tests to check the Spark jobs on small tables.
"""

_CHAIN = """
rs AS (SELECT id, station_name, city_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY station_name IS NULL, station_name,
         city_id NULLS FIRST, station_type NULLS FIRST) AS rn
  FROM weather_stations WHERE id IS NOT NULL) WHERE rn = 1),
rc AS (SELECT id, city_name, country_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY city_name IS NULL, city_name, country_id NULLS FIRST) AS rn
  FROM cities WHERE id IS NOT NULL) WHERE rn = 1),
rk AS (SELECT id, country_name, continent_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY country_name IS NULL, country_name,
         continent_id NULLS FIRST, iso_code NULLS FIRST) AS rn
  FROM countries WHERE id IS NOT NULL) WHERE rn = 1),
rn AS (SELECT id, continent FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY continent IS NULL, continent) AS rn
  FROM continents WHERE id IS NOT NULL) WHERE rn = 1),
chain AS (
  SELECT rs.id AS station_id, rs.station_name, rs.city_id, rc.city_name, rc.country_id, rk.country_name,
         rk.continent_id, rn.continent
  FROM rs LEFT JOIN rc ON rc.id = rs.city_id LEFT JOIN rk ON rk.id = rc.country_id
  LEFT JOIN rn ON rn.id = rk.continent_id)"""

_UNIQUE = """u AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, record_time ORDER BY id) AS r FROM weather_data
  ) WHERE r = 1)"""

_OPS = """ops AS (
  SELECT DISTINCT id, station_id, upper(trim(operation_type)) AS operation_type, operation_date
  FROM station_operation WHERE operation_date IS NOT NULL AND operation_type IS NOT NULL)"""

READINGS_WITH_LOCATIONS = f"""
WITH {_CHAIN}
SELECT w.id, w.station_id, w.record_time, c.station_name, c.city_id, c.city_name, c.country_id, c.country_name,
       c.continent_id, c.continent
FROM weather_data w LEFT JOIN chain c ON c.station_id = w.station_id
"""

HOTTEST_READINGS_PER_COUNTRY = f"""
WITH {_CHAIN}, {_UNIQUE}, r AS (
  SELECT c.country_id, u.id, u.station_id, u.record_time, u.temp_c,
         row_number() OVER (PARTITION BY c.country_id ORDER BY u.temp_c DESC, u.id) AS rank
  FROM u JOIN chain c ON c.station_id = u.station_id
  WHERE u.temp_c IS NOT NULL AND c.country_id IS NOT NULL)
SELECT country_id, CAST(rank AS INTEGER) AS rank, id, station_id, record_time, temp_c FROM r WHERE rank <= 3
"""

MONTHLY_LOCATION_ROLLUP = f"""
WITH {_CHAIN}, {_UNIQUE}, l AS (
  SELECT c.continent_id, c.country_id, CAST(date_trunc('month', u.record_time) AS DATE) AS month, u.temp_c
  FROM u LEFT JOIN chain c ON c.station_id = u.station_id)
SELECT CASE GROUPING(continent_id, country_id, month) WHEN 0 THEN 'country' WHEN 2 THEN 'continent' ELSE 'all' END
         AS level,
       continent_id, country_id, month, count(*) AS readings, avg(CAST(temp_c AS DOUBLE)) AS avg_temp_c
FROM l GROUP BY GROUPING SETS ((continent_id, country_id, month), (continent_id, month), (month))
"""

STATION_STATUS_ASOF = f"""
WITH {_OPS}, m AS (
  SELECT w.id, w.station_id, w.record_time, o.id AS operation_id, o.operation_type, o.operation_date,
         row_number() OVER (PARTITION BY w.id ORDER BY o.operation_date DESC NULLS LAST, o.id DESC NULLS LAST) AS rn
  FROM weather_data w LEFT JOIN ops o
    ON o.station_id = w.station_id AND o.operation_date <= CAST(w.record_time AS DATE))
SELECT id, station_id, record_time, operation_id, operation_type, operation_date FROM m WHERE rn = 1
"""

READINGS_OUTSIDE_OPERATION = f"""
WITH {_OPS}, s AS (SELECT * FROM ops WHERE operation_type IN ('INSTALL', 'REACTIVATE', 'DECOMMISSION')), m AS (
  SELECT w.id, w.station_id, w.record_time, o.id AS operation_id, o.operation_type,
         row_number() OVER (PARTITION BY w.id ORDER BY o.operation_date DESC NULLS LAST, o.id DESC NULLS LAST) AS rn
  FROM weather_data w LEFT JOIN s o
    ON o.station_id = w.station_id AND o.operation_date <= CAST(w.record_time AS DATE))
SELECT id, station_id, record_time,
       CASE WHEN operation_id IS NULL THEN 'before_install' ELSE 'after_decommission' END AS reason
FROM m WHERE rn = 1 AND (operation_id IS NULL OR operation_type = 'DECOMMISSION')
"""

OPERATIONS_WITH_LOCATIONS = f"""
WITH {_CHAIN}, {_OPS}
SELECT c.country_id, o.operation_type, CAST(date_trunc('month', o.operation_date) AS DATE) AS month,
       count(DISTINCT o.id) AS operations
FROM ops o LEFT JOIN chain c ON c.station_id = o.station_id
GROUP BY 1, 2, 3
"""

STATION_INVENTORY = f"""
WITH {_CHAIN}, {_OPS},
ids AS (SELECT DISTINCT id AS station_id FROM weather_stations WHERE id IS NOT NULL),
span AS (SELECT station_id, min(record_time) AS first_reading, max(record_time) AS last_reading,
                count(DISTINCT record_time) AS readings FROM weather_data GROUP BY 1),
lo AS (SELECT station_id, operation_type AS last_operation_type FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY operation_date DESC, id DESC) AS rn FROM ops)
  WHERE rn = 1)
SELECT i.station_id, c.station_name, c.city_name, c.country_name, s.first_reading, s.last_reading,
       coalesce(s.readings, 0) AS readings, lo.last_operation_type
FROM ids i LEFT JOIN chain c ON c.station_id = i.station_id LEFT JOIN span s ON s.station_id = i.station_id
LEFT JOIN lo ON lo.station_id = i.station_id
"""

ORPHAN_READINGS = """
SELECT id, station_id, record_time FROM weather_data w
WHERE NOT EXISTS (SELECT 1 FROM weather_stations s WHERE s.id = w.station_id)
"""

STATION_NAME_CONFLICTS = """
WITH r AS (
  SELECT 'continents' AS table_name, id, continent AS name, CAST(NULL AS BIGINT) AS parent FROM continents
  UNION ALL SELECT 'countries', id, country_name, continent_id FROM countries
  UNION ALL SELECT 'cities', id, city_name, country_id FROM cities
  UNION ALL SELECT 'weather_stations', id, station_name, city_id FROM weather_stations),
k AS (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY name NULLS LAST, parent NULLS LAST) AS rn FROM r),
c AS (SELECT table_name, id, count(DISTINCT name) + max(CAST(name IS NULL AS INTEGER)) AS names,
             count(DISTINCT parent) + max(CAST(parent IS NULL AS INTEGER)) AS parents FROM r GROUP BY 1, 2)
SELECT c.*, k.name AS kept_name, k.parent AS kept_parent_id
FROM c JOIN k ON k.table_name = c.table_name AND k.id = c.id AND k.rn = 1 WHERE names > 1 OR parents > 1
"""

STATION_AVAILABILITY_MONTHLY = f"""
WITH {_OPS},
span AS (SELECT unnest(generate_series(date_trunc('hour', min(record_time)), date_trunc('hour', max(record_time)), INTERVAL 1 HOUR)) AS hour
         FROM weather_data),
st AS (SELECT DISTINCT id AS station_id FROM weather_stations),
h AS (
  SELECT st.station_id, span.hour,
         (SELECT o.operation_type FROM ops o WHERE o.station_id = st.station_id AND o.operation_date <= CAST(span.hour AS DATE)
            AND o.operation_type IN ('INSTALL', 'REACTIVATE', 'DECOMMISSION') ORDER BY o.operation_date DESC, o.id DESC LIMIT 1) AS status
  FROM st CROSS JOIN span),
w AS (SELECT DISTINCT station_id, date_trunc('hour', record_time) AS hour FROM weather_data)
SELECT h.station_id, CAST(date_trunc('month', h.hour) AS DATE) AS month, count(*) AS expected_hours, count(w.hour) AS covered_hours,
       count(w.hour) / count(*) AS availability
FROM h LEFT JOIN w ON w.station_id = h.station_id AND w.hour = h.hour WHERE h.status <> 'DECOMMISSION' GROUP BY 1, 2
"""

NEIGHBOUR_TEMPERATURE_BIAS = f"""
WITH {_CHAIN},
s AS (SELECT * FROM (
  SELECT station_id, date_trunc('hour', record_time) AS hour, temp_c,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', record_time) ORDER BY record_time, id) AS rn
  FROM weather_data) WHERE rn = 1 AND temp_c IS NOT NULL),
l AS (SELECT s.station_id, s.hour, s.temp_c, c.city_id FROM s JOIN chain c ON c.station_id = s.station_id WHERE c.city_id IS NOT NULL),
d AS (SELECT a.station_id, a.hour, any_value(a.temp_c) - avg(b.temp_c) AS difference
      FROM l a JOIN l b ON a.city_id = b.city_id AND a.hour = b.hour AND a.station_id <> b.station_id GROUP BY 1, 2)
SELECT station_id, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS hours, avg(difference) AS mean_difference FROM d GROUP BY 1, 2
"""

COMPLETE_HOURLY_TEMPERATURES = f"""
WITH {_CHAIN},
s AS (SELECT * FROM (
  SELECT station_id, date_trunc('hour', record_time) AS hour, temp_c,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', record_time) ORDER BY record_time, id) AS rn
  FROM weather_data) WHERE rn = 1),
l AS (SELECT s.station_id, s.hour, s.temp_c, c.city_id FROM s JOIN chain c ON c.station_id = s.station_id WHERE c.city_id IS NOT NULL AND s.temp_c IS NOT NULL),
d AS (SELECT a.station_id, a.hour, any_value(a.temp_c) - avg(b.temp_c) AS difference
      FROM l a JOIN l b ON a.city_id = b.city_id AND a.hour = b.hour AND a.station_id <> b.station_id GROUP BY 1, 2),
bias AS (SELECT station_id, date_trunc('month', hour) AS month, avg(difference) AS mean_difference FROM d GROUP BY 1, 2),
h AS (SELECT station_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM s GROUP BY 1),
v AS (
  SELECT h.station_id, h.hour, s.temp_c AS measured, CASE WHEN s.station_id IS NULL THEN (b.temp_c + a.temp_c) / 2.0 END AS interpolated,
         (SELECT avg(l.temp_c) FROM l JOIN chain c ON c.station_id = h.station_id AND c.city_id = l.city_id
          WHERE l.hour = h.hour AND l.station_id <> h.station_id) + bias.mean_difference AS neighbours
  FROM h LEFT JOIN s ON s.station_id = h.station_id AND s.hour = h.hour
  LEFT JOIN s b ON b.station_id = h.station_id AND b.hour = h.hour - INTERVAL 1 HOUR
  LEFT JOIN s a ON a.station_id = h.station_id AND a.hour = h.hour + INTERVAL 1 HOUR
  LEFT JOIN bias ON bias.station_id = h.station_id AND bias.month = date_trunc('month', h.hour))
SELECT station_id, hour, coalesce(measured, interpolated, neighbours) AS temp_c,
       CASE WHEN measured IS NOT NULL THEN 'measured' WHEN interpolated IS NOT NULL THEN 'interpolated'
            WHEN neighbours IS NOT NULL THEN 'neighbours' ELSE 'missing' END AS source
FROM v
"""
