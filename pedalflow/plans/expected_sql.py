"""Expected results of the deterministic jobs, stated as SQL (DuckDB dialect).

These statements run over the raw tables registered as views under their
names (``rides``, ``weather_hourly``, ``ride_csv_lines``, ``param_sets``)
and serve as an independent check of the Spark jobs. Each constant is named
after the job whose result it states. They are written for
clarity, not speed.
"""

from __future__ import annotations

TRIP_COLS = ("ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
             "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual")



def _is_nan(c: str) -> str:
    """NaN test by text form; the Parquet reader can hand NaN values to ``isnan`` as ordinary numbers."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan', 'NaN'))"


def _between(c: str, lo: int, hi: int) -> str:
    return f"({c} BETWEEN {lo} AND {hi} AND NOT {_is_nan(c)})"


# Each trip rule as a predicate that is never NULL.
TRIP_RULES_SQL = {
    "complete": ("coalesce(ride_id IS NOT NULL AND rideable_type IS NOT NULL AND started_at IS NOT NULL "
                 "AND ended_at IS NOT NULL AND start_station_name IS NOT NULL AND start_station_id IS NOT NULL "
                 "AND end_station_name IS NOT NULL AND end_station_id IS NOT NULL AND start_lat IS NOT NULL "
                 "AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL "
                 "AND member_casual IS NOT NULL AND NOT " + _is_nan("start_lat") + " AND NOT " + _is_nan("start_lng")
                 + " AND NOT " + _is_nan("end_lat") + " AND NOT " + _is_nan("end_lng") + ", false)"),
    "ride_id_length": "coalesce(length(ride_id) = 16, false)",
    "ride_id_chars": r"coalesce(regexp_full_match(ride_id, '[\p{L}\p{N}]+'), false)",
    "bike_type": "coalesce(rideable_type IN ('classic_bike', 'electric_bike', 'docked_bike'), false)",
    "trip_order": "coalesce(started_at < ended_at, false)",
    "station_names": "coalesce(start_station_name <> '' AND end_station_name <> '', false)",
    "station_ids": ("coalesce(regexp_full_match(start_station_id, '[A-Z]{2}\\p{Nd}{3}\\n?') "
                    "AND regexp_full_match(end_station_id, '[A-Z]{2}\\p{Nd}{3}\\n?'), false)"),
    "coordinates": (f"coalesce({_between('start_lat', -90, 90)} AND {_between('end_lat', -90, 90)} "
                    f"AND {_between('start_lng', -180, 180)} AND {_between('end_lng', -180, 180)}, false)"),
    "user_type": "coalesce(member_casual IN ('member', 'casual'), false)",
}
LEGACY_COORDINATES_SQL = (f"coalesce({_between('start_lat', -90, 90)} AND {_between('start_lng', -90, 90)} "
                          f"AND {_between('end_lat', -180, 180)} AND {_between('end_lng', -180, 180)}, false)")

WEATHER_TIME_OK = (r"coalesce(regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') "
                   "AND try_strptime(datetime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)")
WEATHER_RULES_SQL = {
    "complete": ("coalesce(name IS NOT NULL AND datetime IS NOT NULL AND temp IS NOT NULL AND NOT "
                 + _is_nan("temp") + ", false)"),
    "temperature": f"coalesce({_between('temp', -148, 212)}, false)",
    "city": "coalesce(name IN ('nyc'), false)",
    "timestamp": WEATHER_TIME_OK,
}

ALL_TRIP_RULES = " AND ".join(TRIP_RULES_SQL.values())
ALL_WEATHER_RULES = " AND ".join(WEATHER_RULES_SQL.values())

CLEAN_TRIPS = f"SELECT {TRIP_COLS} FROM rides WHERE {ALL_TRIP_RULES}"
CLEAN_WEATHER = (f"SELECT name, try_strptime(datetime, '%Y-%m-%dT%H:%M:%S') AS datetime, temp "
                 f"FROM weather_hourly WHERE {ALL_WEATHER_RULES}")


def _with_temperatures(trips: str, weather: str, columns: str = TRIP_COLS) -> str:
    """Every pairing of a trip with a reading of its start hour and one of its end hour."""
    mean = "round((start_temp::DECIMAL(12, 6) + end_temp::DECIMAL(12, 6)) * 0.5, 2)::DOUBLE"
    return (f"SELECT {columns}, start_temp, end_temp, {mean} AS avg_temp FROM "
            f"(SELECT *, date_trunc('hour', started_at) AS h1, date_trunc('hour', ended_at) AS h2 FROM {trips}) "
            f"JOIN (SELECT date_trunc('hour', datetime) AS h1, temp AS start_temp FROM {weather}) USING (h1) "
            f"JOIN (SELECT date_trunc('hour', datetime) AS h2, temp AS end_temp FROM {weather}) USING (h2)")


ENRICHED = _with_temperatures("clean_trips", "clean_weather")
HOURLY_WEATHER = ("SELECT name, date_trunc('hour', datetime) AS hour, round(avg(CAST(temp AS DECIMAL(12, 6))), 2)::DOUBLE AS temp "
                  "FROM clean_weather GROUP BY 1, 2")

BASE = f"WITH clean_trips AS ({CLEAN_TRIPS}), clean_weather AS ({CLEAN_WEATHER}), enriched AS ({ENRICHED}) "


def _keep(rule_sql: str) -> str:
    return f"SELECT * FROM rides WHERE {rule_sql}"


def _keep_weather(rule_sql: str) -> str:
    return f"SELECT * FROM weather_hourly WHERE {rule_sql}"


def _reasons(rules: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN NOT ({sql}) THEN '{name}' END" for name, sql in rules.items())
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _violations(dataset: str, table: str, rules: dict[str, str]) -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{name}' AS rule, count(*) FILTER (WHERE NOT ({sql})) AS failures, "
        f"count(*) AS rows FROM {table}" for name, sql in rules.items())
    return rows


DROP_INCOMPLETE = (_keep(TRIP_RULES_SQL["complete"]))
VALID_RIDE_ID_LENGTH = (_keep(TRIP_RULES_SQL["ride_id_length"]))
VALID_RIDE_ID_CHARS = (_keep(TRIP_RULES_SQL["ride_id_chars"]))
VALID_BIKE_TYPE = (_keep(TRIP_RULES_SQL["bike_type"]))
VALID_TRIP_ORDER = (_keep(TRIP_RULES_SQL["trip_order"]))
VALID_TRIP_TIMESTAMPS = (_keep("started_at IS NOT NULL AND ended_at IS NOT NULL"))
VALID_STATION_NAMES = (_keep(TRIP_RULES_SQL["station_names"]))
VALID_STATION_IDS = (_keep(TRIP_RULES_SQL["station_ids"]))
VALID_COORDINATES = (_keep(TRIP_RULES_SQL["coordinates"]))
VALID_COORDINATES_LEGACY = (_keep(LEGACY_COORDINATES_SQL))
VALID_USER_TYPE = (_keep(TRIP_RULES_SQL["user_type"]))
VALID_CITY = (_keep_weather(WEATHER_RULES_SQL["city"]))
VALID_TEMPERATURE = (_keep_weather(WEATHER_RULES_SQL["temperature"]))
VALID_WEATHER_TIMESTAMP = (_keep_weather(WEATHER_RULES_SQL["timestamp"]))
REJECTED_TRIPS = (f"SELECT {TRIP_COLS}, {_reasons(TRIP_RULES_SQL)} AS reasons FROM rides "
                       f"WHERE NOT ({ALL_TRIP_RULES})")
QUARANTINE_TRIPS = (f"SELECT {TRIP_COLS}, {_reasons(TRIP_RULES_SQL)} AS reasons FROM rides "
                         f"WHERE NOT ({ALL_TRIP_RULES})")
REJECTED_WEATHER = (f"SELECT name, datetime, temp, {_reasons(WEATHER_RULES_SQL)} AS reasons "
                         f"FROM weather_hourly WHERE NOT ({ALL_WEATHER_RULES})")
RULE_VIOLATION_COUNTS = (_violations("trips", "rides", TRIP_RULES_SQL) + " UNION ALL "
                              + _violations("weather", "weather_hourly", WEATHER_RULES_SQL))
DISTINCT_RIDES = ("SELECT DISTINCT * FROM rides")
DUPLICATE_RIDE_IDS = ("SELECT ride_id, sum(n) AS rows, count(*) AS versions FROM "
                           f"(SELECT {TRIP_COLS}, count(*) AS n FROM rides GROUP BY ALL) "
                           "GROUP BY ride_id HAVING sum(n) > 1")
TRIPS_WITH_WEATHER = (BASE + "SELECT * FROM enriched")
ETL_FULL_RUN = (BASE + "SELECT * FROM enriched")
SQL_TRANSFORM = (BASE + "SELECT start_station_id AS station_id, count(*) AS rides, min(start_temp) AS coldest, "
                 "max(start_temp) AS warmest FROM enriched GROUP BY 1")
JOIN_START_HOUR = (BASE + ("SELECT t.*, w.temp AS start_temp FROM clean_trips t JOIN clean_weather w "
                               "ON date_trunc('hour', t.started_at) = date_trunc('hour', w.datetime)"))
JOIN_END_HOUR = (BASE + ("SELECT t.*, w.temp AS end_temp FROM clean_trips t JOIN clean_weather w "
                             "ON date_trunc('hour', t.ended_at) = date_trunc('hour', w.datetime)"))
RIDES_BY_DAY = (BASE + ("SELECT CAST(day(started_at) AS INTEGER) AS day, count(ride_id) AS num_rides "
                            "FROM enriched GROUP BY 1 ORDER BY 1"))
RIDES_BY_HOUR = (BASE + ("SELECT CAST(hour(started_at) AS INTEGER) AS hour, count(ride_id) AS num_rides "
                             "FROM enriched GROUP BY 1 ORDER BY 1"))
RIDES_BY_WEEKDAY = (BASE + ("SELECT strftime(started_at, '%a') AS day_of_week, count(ride_id) AS num_rides "
                                "FROM enriched GROUP BY 1 ORDER BY 1"))
RIDES_BY_MONTH = (BASE + ("SELECT strftime(started_at, '%Y-%m') AS month, count(ride_id) AS num_rides "
                              "FROM enriched GROUP BY 1 ORDER BY 1"))
WEEKDAY_HOUR_MATRIX = (BASE + ("SELECT strftime(started_at, '%a') AS day_of_week, "
                                   "CAST(hour(started_at) AS INTEGER) AS hour, count(ride_id) AS num_rides "
                                   "FROM enriched GROUP BY 1, 2"))
BIKE_TYPE_SHARE = (BASE + ("SELECT rideable_type AS bike_type, count(*) / (SELECT count(*) FROM enriched) * 100 "
                               "AS percentage FROM enriched GROUP BY 1"))
USER_TYPE_SHARE = (BASE + ("SELECT member_casual AS user_type, count(*) / (SELECT count(*) FROM enriched) * 100 "
                               "AS percentage FROM enriched GROUP BY 1"))
TEMPERATURE_BOUNDS = (BASE + ("SELECT CAST(min(trunc(avg_temp)) AS INTEGER) AS min, "
                                  "CAST(max(trunc(avg_temp)) AS INTEGER) AS max FROM enriched"))
RIDES_BY_TEMPERATURE = (BASE + (
        ", b AS (SELECT CAST(min(trunc(avg_temp)) AS INTEGER) AS lo, CAST(max(trunc(avg_temp)) AS INTEGER) AS hi "
        "FROM enriched) "
        "SELECT CASE WHEN lo = hi THEN NULL WHEN avg_temp < lo THEN 0 WHEN avg_temp >= hi THEN 10 "
        "ELSE CAST(floor(9 * (avg_temp - lo) / (hi - lo)) AS BIGINT) + 1 END AS bucket, "
        "CAST(min(trunc(avg_temp)) AS INTEGER) AS min_temp, CAST(max(trunc(avg_temp)) AS INTEGER) AS max_temp, "
        "count(ride_id) AS num_rides FROM enriched, b GROUP BY 1 ORDER BY 1"))
RIDES_BY_TEMPERATURE_AND_USER_TYPE = (BASE + (
        "SELECT CAST(trunc(avg_temp) AS INTEGER) AS degree, member_casual AS user_type, count(*) AS num_rides "
        "FROM enriched GROUP BY 1, 2"))
TRIP_ENDPOINTS = (BASE + ("SELECT ride_id, 'start' AS endpoint, start_lng AS lng, start_lat AS lat FROM enriched "
                              "UNION ALL SELECT ride_id, 'end', end_lng, end_lat FROM enriched"))
ENDPOINT_DENSITY = (BASE + (
        ", p AS (SELECT 'start' AS endpoint, start_lng AS lng, start_lat AS lat FROM enriched "
        "UNION ALL SELECT 'end', end_lng, end_lat FROM enriched) "
        "SELECT endpoint, CAST(floor(lng * 100) AS BIGINT) AS cell_x, CAST(floor(lat * 100) AS BIGINT) AS cell_y, "
        "count(*) AS num_points FROM p GROUP BY 1, 2, 3"))
ENRICHMENT_FANOUT = (BASE + "SELECT ride_id, count(*) AS rows FROM enriched GROUP BY 1 HAVING count(*) > 1")
STATION_DEPARTURES = (BASE + ("SELECT start_station_id AS station_id, count(*) AS rides FROM clean_trips "
                                  "GROUP BY 1"))
STATION_ARRIVALS = (BASE + "SELECT end_station_id AS station_id, count(*) AS rides FROM clean_trips GROUP BY 1")
STREAMING_STATION_COUNTS = (BASE + ("SELECT start_station_id AS station_id, count(*) AS rides FROM clean_trips "
                                        "GROUP BY 1"))
STATION_PAIRS = (BASE + (
        "SELECT start_station_id, end_station_id, count(*) AS rides, "
        "avg(epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS mean_minutes FROM clean_trips GROUP BY 1, 2"))
TOP_STATION_PAIRS = (BASE + (
        ", p AS (SELECT start_station_id, end_station_id, count(*) AS rides FROM clean_trips GROUP BY 1, 2) "
        "SELECT CAST(row_number() OVER (ORDER BY rides DESC, start_station_id, end_station_id) AS INTEGER) AS rank, "
        "start_station_id, end_station_id, rides FROM p ORDER BY rank LIMIT 10"))
ROUND_TRIP_SHARE = (BASE + (
        "SELECT rideable_type AS bike_type, count(*) AS rides, "
        "count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips, "
        "count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share FROM clean_trips GROUP BY 1"))
MEMBER_SHARE_BY_HOUR = (BASE + (
        "SELECT CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS rides, "
        "count(*) FILTER (WHERE member_casual = 'member') / count(*) AS member_share FROM clean_trips "
        "GROUP BY 1 ORDER BY 1"))
STATION_DAILY_NET_FLOW = (BASE + (
        ", m AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, 1 AS dep, 0 AS arr "
        "FROM clean_trips UNION ALL SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM clean_trips) "
        "SELECT station_id, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net "
        "FROM m GROUP BY 1, 2"))
RIDE_DURATION_BY_TYPE = (BASE + (
        ", d AS (SELECT rideable_type AS bike_type, member_casual AS user_type, "
        "date_diff('second', started_at, ended_at) AS s FROM clean_trips) "
        "SELECT bike_type, user_type, count(*) AS rides, min(s) AS min_seconds, max(s) AS max_seconds, "
        "avg(s) AS mean_seconds, quantile_cont(s, 0.5) AS median_seconds FROM d GROUP BY 1, 2"))
STATION_DIRECTORY = (BASE + (
        ", s AS (SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, "
        "start_lng AS lng FROM clean_trips UNION ALL SELECT end_station_id, end_station_name, end_lat, end_lng "
        "FROM clean_trips), n AS (SELECT station_id, name, count(*) AS c FROM s GROUP BY 1, 2), "
        "best AS (SELECT station_id, arg_min(name, (-c, name)) AS name FROM n GROUP BY 1) "
        "SELECT s.station_id, best.name, count(*) AS sightings, avg(lat) AS lat, avg(lng) AS lng "
        "FROM s JOIN best USING (station_id) GROUP BY 1, 2"))
STATION_NAME_CONFLICTS = (BASE + (
        ", s AS (SELECT start_station_id AS station_id, start_station_name AS name, started_at AS t FROM clean_trips "
        "UNION ALL SELECT end_station_id, end_station_name, ended_at FROM clean_trips), "
        "n AS (SELECT station_id, name, count(*) AS sightings, min(t) AS first_seen, max(t) AS last_seen "
        "FROM s GROUP BY 1, 2) "
        "SELECT * FROM n WHERE station_id IN (SELECT station_id FROM n GROUP BY 1 HAVING count(*) > 1)"))
WEATHER_DUPLICATE_HOURS = (BASE + (
        "SELECT name, date_trunc('hour', datetime) AS hour, count(*) AS readings, count(DISTINCT temp) "
        "AS distinct_temps FROM clean_weather GROUP BY 1, 2 HAVING count(*) > 1"))
WEATHER_ONE_PER_HOUR = (BASE + HOURLY_WEATHER)
TRIPS_WITH_WEATHER_UNIQUE_HOUR = (BASE + (
        f", hw AS ({HOURLY_WEATHER}) " + _with_temperatures("clean_trips", "(SELECT hour AS datetime, temp FROM hw)")))
LOST_TRIPS = (BASE + (
        ", h AS (SELECT DISTINCT date_trunc('hour', datetime) AS hour FROM clean_weather), "
        "f AS (SELECT t.*, date_trunc('hour', started_at) IN (SELECT hour FROM h) AS has_s, "
        "date_trunc('hour', ended_at) IN (SELECT hour FROM h) AS has_e FROM clean_trips t) "
        f"SELECT {TRIP_COLS}, CASE WHEN NOT has_s AND NOT has_e THEN 'both' WHEN NOT has_s THEN 'start' "
        "ELSE 'end' END AS missing FROM f WHERE NOT (has_s AND has_e)"))
HOURLY_RIDE_WEATHER = (BASE + (
        f", hw AS ({HOURLY_WEATHER}), r AS (SELECT date_trunc('hour', started_at) AS hour, count(*) AS rides "
        "FROM clean_trips GROUP BY 1) SELECT r.hour, r.rides, hw.temp FROM r LEFT JOIN hw "
        "ON hw.hour = r.hour AND hw.name = 'nyc' ORDER BY r.hour"))
DAILY_RIDE_WEATHER = (BASE + (
        f", hw AS ({HOURLY_WEATHER}), r AS (SELECT CAST(started_at AS DATE) AS ride_date, count(*) AS rides "
        "FROM clean_trips GROUP BY 1), d AS (SELECT CAST(hour AS DATE) AS ride_date, avg(temp) AS mean_temp, "
        "min(temp) AS min_temp, max(temp) AS max_temp FROM hw WHERE name = 'nyc' GROUP BY 1) "
        "SELECT r.ride_date, r.rides, d.mean_temp, d.min_temp, d.max_temp FROM r LEFT JOIN d USING (ride_date) "
        "ORDER BY 1"))
STREAMING_HOURLY_RIDES = (BASE + ("SELECT date_trunc('hour', started_at) AS hour, count(*) AS rides "
                                      "FROM clean_trips GROUP BY 1"))
NULL_PROFILE = (" UNION ALL ".join(
        f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        + (f"count(*) FILTER (WHERE {_is_nan(c)}) AS nans, 0 AS empties, " if c in (
            "start_lat", "start_lng", "end_lat", "end_lng") else
           ("0 AS nans, 0 AS empties, " if c in ("started_at", "ended_at") else
            f"0 AS nans, count(*) FILTER (WHERE {c} = '') AS empties, "))
        + f"count(DISTINCT {c}) AS distinct_values FROM rides" for c in TRIP_COLS.split(", ")))
PARAM_SET_VALIDATION = ("SELECT set_id, dataset, reason IS NULL AS usable, reason FROM (SELECT set_id, dataset, "
        "CASE WHEN NOT coalesce(json_valid(body), false) OR trim(body) = '' OR json_type(body) <> 'OBJECT' "
        "THEN 'parse' "
        "WHEN len(list_filter(json_keys(body), lambda k: NOT list_contains(CASE dataset "
        "WHEN 'trips' THEN ['columns', 'expected_ride_id_length', 'min_latitude', 'max_latitude', "
        "'min_longitude', 'max_longitude', 'valid_bike_types', 'expected_datetime_format', 'valid_user_types'] "
        "WHEN 'weather' THEN ['columns', 'expected_date_time_format', 'city_names', 'min_temp', 'max_temp'] "
        "ELSE [] END, k))) > 0 THEN 'unknown_key' END AS reason FROM param_sets)")
CSV_HEADER_CONTRACT = ("WITH h AS (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS names "
        "FROM ride_csv_lines WHERE line_no = 1), c AS (SELECT ['" + "', '".join(TRIP_COLS.split(", ")) + "'] AS names) "
        "SELECT file_name, list_sort(h.names) = list_sort(c.names) AS ok, "
        "list_sort(list_filter(c.names, lambda x: NOT list_contains(h.names, x))) AS missing, "
        "list_sort(list_distinct(list_filter(h.names, lambda x: NOT list_contains(c.names, x)))) AS extra FROM h, c")



_CONTRACT_LIST = "['" + "', '".join(TRIP_COLS.split(", ")) + "']"
_UNQUOTED = "regexp_replace(t, '\"([^\"]|\"\")*\"', '', 'g')"

WEATHER_GAPS = BASE + (
    ", h AS (SELECT DISTINCT date_trunc('hour', datetime) AS hour FROM clean_weather), "
    "span AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h) "
    "SELECT hour FROM span WHERE hour NOT IN (SELECT hour FROM h)")
CSV_MALFORMED_LINES = (
    "WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM ride_csv_lines), "
    "h AS (SELECT file_name, string_split(t, ',') AS names FROM l WHERE line_no = 1), "
    f"good AS (SELECT file_name, len(names) AS n FROM h WHERE list_sort(names) = list_sort({_CONTRACT_LIST})) "
    "SELECT l.file_name, l.line_no, CASE WHEN t = '' THEN 'blank' ELSE 'field_count' END AS problem "
    "FROM l JOIN good USING (file_name) WHERE l.line_no > 1 AND (t = '' OR "
    f"length({_UNQUOTED}) - length(replace({_UNQUOTED}, ',', '')) + 1 <> n)")

_ORDERED_CLEAN = (
    "WITH r AS (SELECT *, row_number() OVER () - 1 AS pos FROM rides), "
    f"clean_trips AS (SELECT {TRIP_COLS}, pos FROM r WHERE {ALL_TRIP_RULES}), "
    f"clean_weather AS ({CLEAN_WEATHER}), "
    f"enriched AS ({_with_temperatures('clean_trips', 'clean_weather', TRIP_COLS + ', pos')}), "
    "half AS (SELECT count(*) // 2 AS h FROM rides) ")
_ENRICHED_COLS = TRIP_COLS + ", start_temp, end_temp, avg_temp"
UPSERT_ENRICHED_TRIPS = _ORDERED_CLEAN + (
    f", later AS (SELECT {_ENRICHED_COLS} FROM enriched, half WHERE pos >= h) "
    f"SELECT * FROM later UNION ALL SELECT {_ENRICHED_COLS} FROM enriched, half "
    "WHERE pos < h AND ride_id NOT IN (SELECT ride_id FROM later)")
WEATHER_UPSERT = (
    "WITH w AS (SELECT *, row_number() OVER () AS pos FROM weather_hourly), "
    "c AS (SELECT name, try_strptime(datetime, '%Y-%m-%dT%H:%M:%S') AS datetime, temp, pos FROM w "
    f"WHERE {ALL_WEATHER_RULES}) "
    "SELECT name, datetime, arg_max(temp, pos) AS temp FROM c GROUP BY 1, 2")

PARTITIONED_CLEAN_TRIPS = BASE + (
    "SELECT CAST(started_at AS DATE) AS ride_date, count(*) AS rows FROM clean_trips GROUP BY 1 ORDER BY 1")
SINK_SAVE_MODES = BASE + (
    ", n AS (SELECT count(*) AS n FROM clean_trips) "
    "SELECT * FROM (VALUES ('error', true, 1), ('append', false, 2), ('overwrite', false, 1), "
    "('ignore', false, 1)) AS m(mode, second_write_failed, k), n")
SINK_SAVE_MODES = SINK_SAVE_MODES.replace(
    "SELECT * FROM (VALUES", "SELECT mode, second_write_failed, k * n AS rows_after FROM (VALUES")
JDBC_ROUNDTRIP = CLEAN_TRIPS
CLEAN_TABLE = CLEAN_TRIPS
STREAMING_CLEAN_TRIPS = CLEAN_TRIPS
STREAMING_ENRICH_TRIPS = BASE + "SELECT * FROM enriched"
INGEST_WEATHER_CSV = "SELECT name, datetime, temp FROM weather_hourly"

STATION_HOURLY_PROFILE = BASE + (
    ", m AS (SELECT start_station_id AS station_id, CAST(hour(started_at) AS INTEGER) AS hour, 1 AS dep, 0 AS arr "
    "FROM clean_trips UNION ALL SELECT end_station_id, CAST(hour(ended_at) AS INTEGER), 0, 1 FROM clean_trips) "
    "SELECT station_id, hour, sum(dep) AS departures, sum(arr) AS arrivals FROM m GROUP BY 1, 2")
TRIP_SPEED_OUTLIERS = BASE + (
    ", k AS (SELECT ride_id, started_at, start_station_id, end_station_id, "
    "2 * 6371.0088 * asin(sqrt(least(pow(sin(radians(end_lat - start_lat) / 2), 2) + cos(radians(start_lat)) "
    "* cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2), 1.0))) AS distance_km, "
    "(epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS minutes FROM clean_trips) "
    "SELECT *, distance_km / (minutes / 60) AS speed_kmh FROM k WHERE minutes > 0 AND distance_km / (minutes / 60) > 40")


_REPORTS = (("rides_by_temperature", RIDES_BY_TEMPERATURE, "bucket", "num_rides"),
            ("rides_by_day", RIDES_BY_DAY, "day", "num_rides"),
            ("rides_by_hour", RIDES_BY_HOUR, "hour", "num_rides"),
            ("rides_by_weekday", RIDES_BY_WEEKDAY, "day_of_week", "num_rides"),
            ("bike_type_share", BIKE_TYPE_SHARE, "bike_type", "percentage"),
            ("user_type_share", USER_TYPE_SHARE, "user_type", "percentage"))
REPORT_BATCH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST({label} AS VARCHAR) AS label, CAST({value} AS DOUBLE) AS value "
    f"FROM ({sql}) AS {name}_rows" for name, sql, label, value in _REPORTS)

_CURRENT = (BASE + f", current_trips AS (SELECT {TRIP_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY ride_id "
            f"ORDER BY ended_at DESC, {TRIP_COLS}) AS place FROM clean_trips) WHERE place = 1)")
CURRENT_TRIPS = _CURRENT + "SELECT * FROM current_trips"
STATION_STOCK_NEED = _CURRENT + (
    ", e AS (SELECT start_station_id AS station_id, started_at AS t, 1 AS d, 0 AS a FROM current_trips "
    "UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM current_trips), "
    "b AS (SELECT *, t::DATE AS date, sum(a - d) OVER (PARTITION BY station_id, t::DATE ORDER BY t "
    "RANGE UNBOUNDED PRECEDING) AS balance FROM e) "
    "SELECT station_id, date, sum(d) AS departures, sum(a) AS arrivals, greatest(0, -min(balance)) AS bikes_needed, "
    "greatest(0, max(balance)) AS docks_needed FROM b GROUP BY 1, 2")
FLEET_PEAK_USE = _CURRENT + (
    ", e AS (SELECT rideable_type AS bike_type, started_at AS t, 1 AS c FROM current_trips "
    "UNION ALL SELECT rideable_type, ended_at, -1 FROM current_trips), "
    "m AS (SELECT * FROM e UNION ALL SELECT DISTINCT bike_type, date_trunc('hour', t), 0 FROM e), "
    "b AS (SELECT *, sum(c) OVER (PARTITION BY bike_type ORDER BY t RANGE UNBOUNDED PRECEDING) AS level FROM m) "
    "SELECT bike_type, date_trunc('hour', t) AS hour, max(level) AS peak FROM b GROUP BY 1, 2")

# The expected-result statement of each job, by job name.
SQL = {name: globals()[name.upper()] for name in (
    "report_batch",
    "clean_trips",
    "clean_weather",
    "drop_incomplete",
    "valid_ride_id_length",
    "valid_ride_id_chars",
    "valid_bike_type",
    "valid_trip_order",
    "valid_trip_timestamps",
    "valid_station_names",
    "valid_station_ids",
    "valid_coordinates",
    "valid_coordinates_legacy",
    "valid_user_type",
    "valid_city",
    "valid_temperature",
    "valid_weather_timestamp",
    "rejected_trips",
    "quarantine_trips",
    "rejected_weather",
    "rule_violation_counts",
    "distinct_rides",
    "duplicate_ride_ids",
    "trips_with_weather",
    "etl_full_run",
    "sql_transform",
    "join_start_hour",
    "join_end_hour",
    "rides_by_day",
    "rides_by_hour",
    "rides_by_weekday",
    "rides_by_month",
    "weekday_hour_matrix",
    "bike_type_share",
    "user_type_share",
    "temperature_bounds",
    "rides_by_temperature",
    "rides_by_temperature_and_user_type",
    "trip_endpoints",
    "endpoint_density",
    "enrichment_fanout",
    "station_departures",
    "station_arrivals",
    "streaming_station_counts",
    "station_pairs",
    "top_station_pairs",
    "round_trip_share",
    "member_share_by_hour",
    "station_daily_net_flow",
    "ride_duration_by_type",
    "station_directory",
    "station_name_conflicts",
    "weather_duplicate_hours",
    "weather_one_per_hour",
    "trips_with_weather_unique_hour",
    "lost_trips",
    "hourly_ride_weather",
    "daily_ride_weather",
    "streaming_hourly_rides",
    "null_profile",
    "param_set_validation",
    "csv_header_contract",
    "weather_gaps",
    "csv_malformed_lines",
    "upsert_enriched_trips",
    "weather_upsert",
    "partitioned_clean_trips",
    "sink_save_modes",
    "jdbc_roundtrip",
    "clean_table",
    "streaming_clean_trips",
    "streaming_enrich_trips",
    "ingest_weather_csv",
    "station_hourly_profile",
    "trip_speed_outliers",
    "current_trips",
    "station_stock_need",
    "fleet_peak_use",
)}


def oracle_queries() -> dict[str, str]:
    """A copy of the expected-result statements, by job name."""
    return dict(SQL)
