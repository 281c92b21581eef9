"""DuckDB SQL stating what the store and collector jobs return.

Used by the tests to check the Spark jobs on small tables.
"""

def _not_null(table: str, column: str) -> str:
    return f"SELECT '{table}' AS table_name, id, '{column}_not_null' AS rule FROM {table} WHERE {column} IS NULL"


def _chars(table: str, column: str, limit: int) -> str:
    return f"SELECT '{table}', id, '{column}_length' FROM {table} WHERE length({column}) > {limit}"


def _key(table: str, column: str, parent: str) -> str:
    return (f"SELECT '{table}', id, '{column}_foreign_key' FROM {table} t WHERE {column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = t.{column})")


def _unique(table: str) -> str:
    return f"SELECT '{table}', id, 'id_unique' FROM {table} GROUP BY id HAVING count(*) > 1"


VALIDATE_DIMENSIONS = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join([
    _not_null("continents", "continent"),
    _not_null("countries", "continent_id"), _not_null("countries", "country_name"), _not_null("countries", "iso_code"),
    _not_null("cities", "country_id"), _not_null("cities", "city_name"),
    _not_null("weather_stations", "station_name"), _not_null("weather_stations", "city_id"),
    _not_null("station_operation", "station_id"), _not_null("station_operation", "operation_type"),
    _not_null("station_operation", "operation_date"),
    _chars("continents", "continent", 255), _chars("countries", "country_name", 255),
    _chars("countries", "iso_code", 10), _chars("cities", "city_name", 255),
    _chars("weather_stations", "station_name", 255), _chars("weather_stations", "station_type", 50),
    _chars("station_operation", "operation_type", 50), _chars("station_operation", "provider_name", 255),
    "SELECT 'station_operation', id, 'note_length' FROM station_operation WHERE strlen(note) > 65535",
    _unique("continents"), _unique("countries"), _unique("cities"), _unique("weather_stations"),
    _unique("station_operation"),
    _key("countries", "continent_id", "continents"), _key("cities", "country_id", "countries"),
    _key("weather_stations", "city_id", "cities"), _key("station_operation", "station_id", "weather_stations"),
]) + "\n)"

BUILD_STATION_REQUESTS = """
SELECT DISTINCT s.id AS station_id, c.city_name AS city, k.country_name AS country,
       c.city_name || ',' || k.country_name AS q, 'json' AS format, 1 AS num_of_days, 3 AS tp, 'today' AS date
FROM weather_stations s JOIN cities c ON c.id = s.city_id JOIN countries k ON k.id = c.country_id
WHERE c.city_name IS NOT NULL AND k.country_name IS NOT NULL
"""

TOPIC_PARTITION_PROGRESS = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM topic_records GROUP BY 1, 2
"""

DUPLICATE_MESSAGES = """
WITH g AS (
  SELECT value, "partition", "offset", timestamp,
         row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies,
         min(timestamp) OVER (PARTITION BY value) AS first_seen,
         max(timestamp) OVER (PARTITION BY value) AS last_seen
  FROM topic_records WHERE value IS NOT NULL)
SELECT "partition" AS first_partition, "offset" AS first_offset, copies, first_seen, last_seen
FROM g WHERE rn = 1 AND copies > 1
"""

_ATTEMPTS = """d AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM provider_responses) WHERE rn = 1)"""

RESPONSE_ERROR_SUMMARY = f"""
WITH {_ATTEMPTS}, o AS (
  SELECT station_id, CAST(timezone('UTC', requested_at) AS DATE) AS request_date,
    CASE WHEN status_code IS NULL THEN 'timeout'
         WHEN status_code <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_exists(CASE WHEN json_valid(body) THEN body END, '$.data.error') THEN 'provider_error'
         WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.data.current_condition') IS DISTINCT FROM 'ARRAY'
              OR json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data.current_condition') = 0
           THEN 'no_current_condition'
         ELSE 'ok' END AS outcome
  FROM d)
SELECT station_id, request_date, outcome, count(*) AS responses FROM o GROUP BY 1, 2, 3
"""

FETCH_RETRY_OUTCOMES = f"""
WITH {_ATTEMPTS}, g AS (
  SELECT station_id, timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS poll_hour, attempt,
         coalesce(status_code = 200
                  AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.current_condition[0]') = 'OBJECT',
                  false) AS good
  FROM d)
SELECT station_id, poll_hour, count(*) AS attempts, bool_or(good) AS succeeded,
       NOT bool_or(good AND attempt = 1) AND bool_or(good AND attempt = 2) AS succeeded_on_retry
FROM g GROUP BY 1, 2
"""

ARCHIVE_KEY_COLLISIONS = f"""
WITH {_ATTEMPTS}, o AS (
  SELECT response_id, station_id, fetched_at,
         'weather_raw/weather_' || city || '_' || country || '_'
         || strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') || '.json' AS archive_key
  FROM d WHERE status_code = 200
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data.current_condition[0]') = 'OBJECT'),
r AS (SELECT *, row_number() OVER (PARTITION BY archive_key ORDER BY fetched_at DESC, response_id DESC) AS rk FROM o)
SELECT archive_key, count(DISTINCT response_id) AS responses, count(DISTINCT station_id) AS stations,
       max(CASE WHEN rk = 1 THEN response_id END) AS kept_response_id
FROM r GROUP BY 1 HAVING count(DISTINCT response_id) > 1
"""
