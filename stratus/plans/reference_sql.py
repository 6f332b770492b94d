"""Reference SQL (DuckDB dialect) that states what the feed-side queries return.

Each constant is a complete query over views named after the raw tables. Tests
run them with DuckDB over the same Parquet tables and compare with the Spark
results. Shared steps are common table expressions, composed below.
"""

# Decimal numeral with optional sign, exponent and surrounding white space.
_NUMERAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _measure(col: str) -> str:
    v = f"TRY_CAST(NULLIF(regexp_extract({col}, '{_NUMERAL}', 1), '') AS DOUBLE)"
    return f"CASE WHEN abs({v}) <= 1.7976931348623157e308 THEN {v} END"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({col} AS DATE) END"


FEED_TYPED_CTE = f"""
feed_typed AS (
  SELECT {_date('date')} AS date, city, latitude, longitude, timezone,
         {_measure('temp_max_celsius')} AS temp_max_celsius,
         {_measure('temp_min_celsius')} AS temp_min_celsius,
         {_measure('precipitation_mm')} AS precipitation_mm,
         {_measure('wind_speed_max_kmh')} AS wind_speed_max_kmh,
         source_file, date AS date_text
  FROM daily_reports
)"""

SILVER_CTE = """
silver AS (
  SELECT date, city, latitude, longitude, timezone, temp_max_celsius, temp_min_celsius,
         precipitation_mm, wind_speed_max_kmh, source_file,
         temp_max_celsius - temp_min_celsius AS temp_range_celsius
  FROM feed_typed
  WHERE date_text IS NULL OR date_text = '' OR date IS NOT NULL
)"""

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, city
      ORDER BY source_file DESC NULLS LAST, temp_max_celsius DESC NULLS LAST,
               temp_min_celsius DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
               wind_speed_max_kmh DESC NULLS LAST, latitude DESC NULLS LAST,
               longitude DESC NULLS LAST, timezone DESC NULLS LAST) AS rn
    FROM silver) WHERE rn = 1
)"""

GOLD_CTE = """
gold AS (
  SELECT date, city, latitude, longitude, temp_max_celsius, temp_min_celsius, temp_range_celsius,
         precipitation_mm, wind_speed_max_kmh,
         CASE WHEN temp_min_celsius < 0 THEN 1 ELSE 0 END::INTEGER AS is_cold_day,
         CASE WHEN temp_max_celsius > 20 THEN 1 ELSE 0 END::INTEGER AS is_hot_day,
         CASE WHEN temp_min_celsius <= -10 THEN 1 ELSE 0 END::INTEGER AS is_freezing,
         CASE WHEN temp_range_celsius > 15 THEN 1 ELSE 0 END::INTEGER AS extreme_temp_range,
         CASE WHEN precipitation_mm > 0 THEN 1 ELSE 0 END::INTEGER AS is_rainy_day,
         CASE WHEN precipitation_mm > 5 THEN 1 ELSE 0 END::INTEGER AS is_wet_day,
         CASE WHEN precipitation_mm > 10 THEN 1 ELSE 0 END::INTEGER AS is_heavy_rain,
         CASE WHEN wind_speed_max_kmh > 30 THEN 1 ELSE 0 END::INTEGER AS is_windy_day,
         dayname(date) AS day_of_week,
         CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END::INTEGER AS is_weekend,
         day(date)::INTEGER AS day_of_month
  FROM latest
)"""

_GOLD_CHAIN = f"WITH {FEED_TYPED_CTE}, {SILVER_CTE}, {LATEST_CTE}, {GOLD_CTE}"

SILVER_SCAN_SQL = f"WITH {FEED_TYPED_CTE}, {SILVER_CTE} SELECT * FROM silver"

MALFORMED_DATES_SQL = f"""WITH {FEED_TYPED_CTE}
SELECT date_text, city, source_file, count(*)::BIGINT AS rows
FROM feed_typed
WHERE date_text IS NOT NULL AND date_text <> '' AND date IS NULL
GROUP BY date_text, city, source_file"""

LATEST_CITY_DAY_SQL = f"WITH {FEED_TYPED_CTE}, {SILVER_CTE}, {LATEST_CTE} SELECT * FROM latest"

CITY_DAY_TABLE_SQL = f"{_GOLD_CHAIN} SELECT * FROM gold"

DAILY_SUMMARY_SQL = f"""{_GOLD_CHAIN}
SELECT date, avg(temp_max_celsius) AS avg_temp_max_celsius, avg(temp_min_celsius) AS avg_temp_min_celsius,
       coalesce(sum(precipitation_mm), 0.0) AS total_precipitation_mm,
       max(wind_speed_max_kmh) AS max_wind_speed_kmh,
       max(is_rainy_day)::INTEGER AS any_city_rainy, max(is_cold_day)::INTEGER AS any_city_cold
FROM gold WHERE date IS NOT NULL GROUP BY date"""

CITY_SUMMARY_SQL = f"""{_GOLD_CHAIN}
SELECT city, count(*)::BIGINT AS n_days, min(date) AS first_date, max(date) AS last_date,
       avg(temp_max_celsius) AS avg_temp_max_celsius, avg(temp_min_celsius) AS avg_temp_min_celsius,
       coalesce(sum(precipitation_mm), 0.0) AS total_precipitation_mm,
       max(wind_speed_max_kmh) AS max_wind_speed_kmh,
       sum(is_cold_day)::BIGINT AS cold_days, sum(is_rainy_day)::BIGINT AS rainy_days,
       sum(is_cold_day) / count(*) AS cold_rate
FROM gold GROUP BY city"""

SUMMARY_WITH_FLAGS_SQL = f"""{_GOLD_CHAIN},
cs AS (SELECT city, avg(temp_min_celsius) AS a, sum(is_cold_day) / count(*) AS r FROM gold GROUP BY city)
SELECT g.date, g.city, g.temp_min_celsius, g.is_cold_day, cs.a AS city_avg_temp_min_celsius,
       cs.r AS city_cold_rate, g.temp_min_celsius - cs.a AS min_temp_anomaly
FROM gold g LEFT JOIN cs ON g.city = cs.city"""

MONTHLY_CITY_CLIMATE_SQL = f"""{_GOLD_CHAIN}
SELECT date_trunc('month', date)::DATE AS month, city, count(*)::BIGINT AS n_days,
       avg(temp_max_celsius) AS avg_temp_max_celsius, avg(temp_min_celsius) AS avg_temp_min_celsius,
       coalesce(sum(precipitation_mm), 0.0) AS total_precipitation_mm,
       max(wind_speed_max_kmh) AS max_wind_speed_kmh,
       sum(is_cold_day)::BIGINT AS cold_days, sum(is_hot_day)::BIGINT AS hot_days,
       sum(is_rainy_day)::BIGINT AS rainy_days, sum(is_windy_day)::BIGINT AS windy_days
FROM gold WHERE date IS NOT NULL
GROUP BY ROLLUP (date_trunc('month', date)::DATE, city)"""

CITY_TEMPERATURE_RECORDS_SQL = f"""{_GOLD_CHAIN}
SELECT city,
       max(temp_max_celsius) AS record_max_celsius,
       arg_min(date, (-temp_max_celsius, date)) FILTER (WHERE temp_max_celsius IS NOT NULL) AS hottest_date,
       min(temp_min_celsius) AS record_min_celsius,
       arg_min(date, (temp_min_celsius, date)) FILTER (WHERE temp_min_celsius IS NOT NULL) AS coldest_date
FROM gold WHERE date IS NOT NULL GROUP BY city"""

WETTEST_DAYS_TOP_SQL = f"""{_GOLD_CHAIN}
SELECT city, rank, date, precipitation_mm FROM (
  SELECT city, date, precipitation_mm,
         row_number() OVER (PARTITION BY city ORDER BY precipitation_mm DESC, date ASC)::INTEGER AS rank
  FROM gold WHERE date IS NOT NULL AND precipitation_mm IS NOT NULL) WHERE rank <= 3"""

FRESHNESS_BY_CITY_SQL = f"""{_GOLD_CHAIN}
SELECT city, max(date) AS last_date,
       max(date) FILTER (WHERE temp_max_celsius IS NOT NULL AND temp_min_celsius IS NOT NULL
                          AND precipitation_mm IS NOT NULL AND wind_speed_max_kmh IS NOT NULL) AS last_complete_date,
       (DATE '2026-01-01' - max(date) FILTER (WHERE temp_max_celsius IS NOT NULL AND temp_min_celsius IS NOT NULL
                          AND precipitation_mm IS NOT NULL AND wind_speed_max_kmh IS NOT NULL))::INTEGER AS days_behind
FROM gold WHERE date IS NOT NULL GROUP BY city"""

MISSING_CITY_DAYS_SQL = f"""{_GOLD_CHAIN},
span AS (SELECT city, min(date) AS lo, max(date) AS hi FROM gold WHERE date IS NOT NULL GROUP BY city),
days AS (SELECT city, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT d.city, d.date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM gold g WHERE g.city = d.city AND g.date = d.date)"""

ROLLING_7DAY_CITY_SQL = f"""{_GOLD_CHAIN}
SELECT g.date, g.city, count(*)::BIGINT AS days_in_window,
       avg(h.temp_min_celsius) AS min_temp_7d_avg, avg(h.temp_max_celsius) AS max_temp_7d_avg,
       coalesce(sum(h.precipitation_mm), 0.0) AS precipitation_7d_total
FROM gold g JOIN gold h ON g.city = h.city AND h.date BETWEEN g.date - 6 AND g.date
WHERE g.date IS NOT NULL
GROUP BY g.date, g.city"""

COLD_SPELLS_SQL = f"""{_GOLD_CHAIN},
c AS (SELECT city, date, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS grp
      FROM gold WHERE date IS NOT NULL AND is_cold_day = 1)
SELECT city, min(date) AS spell_start, max(date) AS spell_end, (max(date) - min(date) + 1)::INTEGER AS days
FROM c GROUP BY city, grp"""

HEAT_SPELLS_SQL = COLD_SPELLS_SQL.replace("is_cold_day = 1", "is_hot_day = 1")

FLAG_PREVALENCE_SQL = f"""{_GOLD_CHAIN},
u AS (
  UNPIVOT (SELECT is_cold_day, is_hot_day, is_freezing, extreme_temp_range, is_rainy_day, is_wet_day,
                  is_heavy_rain, is_windy_day, is_weekend FROM gold)
  ON is_cold_day, is_hot_day, is_freezing, extreme_temp_range, is_rainy_day, is_wet_day,
     is_heavy_rain, is_windy_day, is_weekend
  INTO NAME indicator VALUE v)
SELECT indicator, sum(v)::BIGINT AS flagged, count(*)::BIGINT AS total, sum(v) / count(*) AS rate,
       printf('%.0f%%', round_even(100.0 * sum(v) / count(*), 0)) AS percent
FROM u GROUP BY indicator"""

RUN_REPORT_SQL = f"""{_GOLD_CHAIN}
SELECT (SELECT count(*) FROM silver)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT city)::BIGINT AS n_cities,
       sum(is_cold_day)::BIGINT AS cold_days, sum(is_rainy_day)::BIGINT AS rainy_days,
       sum(is_weekend)::BIGINT AS weekend_days, sum(extreme_temp_range)::BIGINT AS extreme_range_days,
       printf('%.0f%%', round_even(100.0 * sum(is_cold_day) / count(*), 0)) AS cold_pct,
       printf('%.0f%%', round_even(100.0 * sum(is_rainy_day) / count(*), 0)) AS rainy_pct,
       printf('%.0f%%', round_even(100.0 * sum(is_weekend) / count(*), 0)) AS weekend_pct
FROM gold"""

LAG1_AUTOCORRELATION_SQL = f"""{_GOLD_CHAIN},
x AS (SELECT city, date, temp_min_celsius AS v FROM gold WHERE date IS NOT NULL AND temp_min_celsius IS NOT NULL),
p AS (SELECT x.city, x.v AS a, y.v AS b FROM x LEFT JOIN x y ON y.city = x.city AND y.date = x.date + 1)
SELECT city, count(b)::BIGINT AS n_pairs,
       CASE WHEN count(b) >= 3 AND var_pop(a) FILTER (WHERE b IS NOT NULL) > 0 AND var_pop(b) > 0
            THEN corr(a, b) END AS autocorrelation
FROM p GROUP BY city"""


# ------------------------------------------------------------- snapshots ----

_CITY = r"split_part(regexp_replace(source_file, '\.json$', ''), '_weather_', 1)"

FILES_CTE = f"""
files AS (
  SELECT source_file, min(location_id) AS location_id, min(run_ts) AS run_ts,
         any_value(payload) AS payload, min(landed_at) AS landed_at, {_CITY} AS city
  FROM snapshots WHERE http_status = 200 AND payload IS NOT NULL GROUP BY source_file
),
parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN 1 ELSE 0 END AS ok FROM files
)"""

ATTEMPTS_CTE = f"""
attempts AS (
  SELECT source_file, min(location_id) AS location_id, min(run_ts) AS run_ts,
         min(http_status) AS http_status, min(error) AS error, min(landed_at) AS landed_at, {_CITY} AS city
  FROM snapshots GROUP BY source_file
)"""


def _elem(arr: str) -> str:
    return f"json_extract_string(payload, '$.daily.{arr}[' || pos || ']')"


SNAPSHOT_ROWS_CTE = f"""
positions AS (
  SELECT source_file, city, payload, unnest(range(json_array_length(payload, '$.daily.time')::BIGINT)) AS pos
  FROM parsed WHERE ok = 1 AND json_type(payload, '$.daily.time') = 'ARRAY'
),
snap_rows AS (
  SELECT {_elem('time')} AS date_text, city,
         TRY_CAST(json_extract_string(payload, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(payload, '$.longitude') AS DOUBLE) AS longitude,
         json_extract_string(payload, '$.timezone') AS timezone,
         {_measure(_elem('temperature_2m_max'))} AS temp_max_celsius,
         {_measure(_elem('temperature_2m_min'))} AS temp_min_celsius,
         {_measure(_elem('precipitation_sum'))} AS precipitation_mm,
         {_measure(_elem('wind_speed_10m_max'))} AS wind_speed_max_kmh,
         source_file
  FROM positions
),
snap_silver AS (
  SELECT {_date('date_text')} AS date, city, latitude, longitude, timezone, temp_max_celsius, temp_min_celsius,
         precipitation_mm, wind_speed_max_kmh, source_file,
         temp_max_celsius - temp_min_celsius AS temp_range_celsius
  FROM snap_rows
  WHERE date_text IS NULL OR date_text = '' OR {_date('date_text')} IS NOT NULL
)"""

BRONZE_TO_SILVER_SQL = f"WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE} SELECT * FROM snap_silver"

_SNAP_GOLD = (
    f"WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE}, "
    + LATEST_CTE.replace("FROM silver)", "FROM snap_silver)")
    + ", "
    + GOLD_CTE
)

FULL_REFRESH_SQL = f"{_SNAP_GOLD} SELECT * FROM gold"

REFRESH_DATE_RANGE_SQL = (
    f"{_SNAP_GOLD} SELECT * FROM gold WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
)

STREAMING_DAILY_SUMMARY_SQL = f"""{_SNAP_GOLD}
SELECT date, avg(temp_max_celsius) AS avg_temp_max_celsius, avg(temp_min_celsius) AS avg_temp_min_celsius,
       coalesce(sum(precipitation_mm), 0.0) AS total_precipitation_mm,
       max(wind_speed_max_kmh) AS max_wind_speed_kmh,
       max(is_rainy_day)::INTEGER AS any_city_rainy, max(is_cold_day)::INTEGER AS any_city_cold
FROM gold WHERE date IS NOT NULL GROUP BY date"""

_COMBINED_GOLD = (
    f"WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE}, {FEED_TYPED_CTE}, {SILVER_CTE}, "
    + LATEST_CTE.replace("FROM silver)", "FROM (SELECT * FROM snap_silver UNION ALL SELECT * FROM silver))")
    + ", "
    + GOLD_CTE
)

COMBINED_GOLD_SQL = f"{_COMBINED_GOLD} SELECT * FROM gold"

BACKFILL_PLAN_SQL = f"""{_COMBINED_GOLD},
days AS (SELECT range::DATE AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
complete AS (
  SELECT city, date FROM gold
  WHERE temp_max_celsius IS NOT NULL AND temp_min_celsius IS NOT NULL
    AND precipitation_mm IS NOT NULL AND wind_speed_max_kmh IS NOT NULL),
gaps AS (
  SELECT l.*, day, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INTEGER AS island
  FROM locations l CROSS JOIN days ANTI JOIN complete c ON c.city = l.city AND c.date = day)
SELECT location_id, city, lat AS latitude, lon AS longitude, min(day)::VARCHAR AS start_date, max(day)::VARCHAR AS end_date,
       'temperature_2m_max,temperature_2m_min,precipitation_sum,wind_speed_10m_max' AS daily, 'auto' AS timezone
FROM gaps GROUP BY location_id, city, lat, lon, island"""

UNIT_REPAIR_SQL = f"""{_SNAP_GOLD},
units AS (
  SELECT source_file, json_extract_string(payload, '$.daily_units.temperature_2m_max') AS u_max,
         json_extract_string(payload, '$.daily_units.temperature_2m_min') AS u_min,
         json_extract_string(payload, '$.daily_units.precipitation_sum') AS u_rain,
         json_extract_string(payload, '$.daily_units.wind_speed_10m_max') AS u_wind
  FROM parsed WHERE ok = 1),
restated AS (
  SELECT l.date, l.city, l.source_file,
         CASE u_max WHEN '°C' THEN temp_max_celsius WHEN '°F' THEN (temp_max_celsius - 32) / 1.8 END AS hi,
         CASE u_min WHEN '°C' THEN temp_min_celsius WHEN '°F' THEN (temp_min_celsius - 32) / 1.8 END AS lo,
         CASE u_rain WHEN 'mm' THEN precipitation_mm WHEN 'inch' THEN precipitation_mm * 25.4 END AS rain,
         CASE u_wind WHEN 'km/h' THEN wind_speed_max_kmh WHEN 'mph' THEN wind_speed_max_kmh * 1.609344 END AS wind
  FROM latest l JOIN units USING (source_file)
  WHERE (u_max = '°C' AND u_min = '°C' AND u_rain = 'mm' AND u_wind = 'km/h') IS NOT TRUE)
SELECT r.date, r.city, r.source_file, hi AS temp_max_celsius, lo AS temp_min_celsius, rain AS precipitation_mm,
       wind AS wind_speed_max_kmh, hi - lo AS temp_range_celsius,
       (((is_cold_day = 1) <> coalesce(lo < 0, false))::INTEGER + ((is_hot_day = 1) <> coalesce(hi > 20, false))::INTEGER
        + ((is_freezing = 1) <> coalesce(lo <= -10, false))::INTEGER
        + ((extreme_temp_range = 1) <> coalesce(hi - lo > 15, false))::INTEGER
        + ((is_rainy_day = 1) <> coalesce(rain > 0, false))::INTEGER + ((is_wet_day = 1) <> coalesce(rain > 5, false))::INTEGER
        + ((is_heavy_rain = 1) <> coalesce(rain > 10, false))::INTEGER
        + ((is_windy_day = 1) <> coalesce(wind > 30, false))::INTEGER)::INTEGER AS flags_changed
FROM restated r JOIN gold g ON g.city = r.city AND g.date IS NOT DISTINCT FROM r.date"""

BRONZE_SCAN_SQL = f"""WITH {FILES_CTE}
SELECT source_file, city, ok::INTEGER AS parsed,
       CASE WHEN ok = 1 THEN TRY_CAST(json_extract_string(payload, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN ok = 1 THEN TRY_CAST(json_extract_string(payload, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN ok = 1 THEN TRY_CAST(json_extract_string(payload, '$.elevation') AS DOUBLE) END AS elevation,
       CASE WHEN ok = 1 THEN TRY_CAST(json_extract_string(payload, '$.utc_offset_seconds') AS INTEGER) END AS utc_offset_seconds,
       CASE WHEN ok = 1 THEN json_extract_string(payload, '$.timezone') END AS timezone,
       CASE WHEN ok = 1 AND json_type(payload, '$.daily.time') = 'ARRAY'
            THEN json_array_length(payload, '$.daily.time')::INTEGER END AS n_days,
       CASE WHEN ok = 1 THEN (coalesce(json_extract_string(payload, '$.daily_units.temperature_2m_max') = '°C', false)
                          AND coalesce(json_extract_string(payload, '$.daily_units.temperature_2m_min') = '°C', false)
                          AND coalesce(json_extract_string(payload, '$.daily_units.precipitation_sum') = 'mm', false)
                          AND coalesce(json_extract_string(payload, '$.daily_units.wind_speed_10m_max') = 'km/h', false))::INTEGER
       END AS units_ok
FROM parsed"""

UNIT_CONSISTENCY_SQL = f"""WITH {FILES_CTE},
u AS (SELECT payload FROM parsed WHERE ok = 1),
names(measure) AS (VALUES ('time'), ('temperature_2m_max'), ('temperature_2m_min'), ('precipitation_sum'), ('wind_speed_10m_max'))
SELECT measure, json_extract_string(payload, '$.daily_units.' || measure) AS unit, count(*)::BIGINT AS files
FROM u, names GROUP BY 1, 2"""

SNAPSHOT_REVISIONS_SQL = f"""WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE}
SELECT date, city, count(DISTINCT source_file)::BIGINT AS n_files,
       count(DISTINCT (temp_max_celsius, temp_min_celsius, precipitation_mm, wind_speed_max_kmh))::BIGINT AS n_versions,
       min(source_file) AS first_file, max(source_file) AS last_file,
       CASE WHEN count(DISTINCT (temp_max_celsius, temp_min_celsius, precipitation_mm, wind_speed_max_kmh)) > 1
            THEN 1 ELSE 0 END::INTEGER AS revised
FROM snap_silver WHERE date IS NOT NULL GROUP BY date, city"""

INGEST_BRONZE_SQL = f"""WITH {FILES_CTE}
SELECT source_file, location_id, city, run_ts, payload FROM files"""

FETCH_ERRORS_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT source_file, location_id, city, run_ts, http_status, error FROM attempts
WHERE http_status IS NULL OR http_status <> 200"""

FETCH_OUTCOMES_BY_RUN_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT run_ts, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE http_status = 200)::BIGINT AS succeeded,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200)::BIGINT AS failed,
       count(DISTINCT location_id)::BIGINT AS locations
FROM attempts GROUP BY run_ts"""

LOCATION_FETCH_HEALTH_SQL = f"""WITH {ATTEMPTS_CTE},
a AS (SELECT location_id, count(*)::BIGINT AS attempts,
             count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200)::BIGINT AS failures,
             max(run_ts) FILTER (WHERE http_status = 200) AS last_success_run
      FROM attempts GROUP BY location_id)
SELECT a.location_id, l.city, a.attempts, a.failures, a.last_success_run,
       (SELECT count(*) FROM attempts t WHERE t.location_id = a.location_id
          AND (t.http_status IS NULL OR t.http_status <> 200)
          AND (a.last_success_run IS NULL OR t.run_ts > a.last_success_run))::BIGINT AS failure_streak
FROM a LEFT JOIN locations l ON l.location_id = a.location_id"""

COORDINATE_DRIFT_SQL = f"""WITH {FILES_CTE},
g AS (SELECT location_id, source_file,
             TRY_CAST(json_extract_string(payload, '$.latitude') AS DOUBLE) AS rlat,
             TRY_CAST(json_extract_string(payload, '$.longitude') AS DOUBLE) AS rlon
      FROM parsed WHERE ok = 1),
n AS (SELECT location_id, arg_max(rlat, source_file) AS rlat, arg_max(rlon, source_file) AS rlon
      FROM g WHERE rlat IS NOT NULL AND rlon IS NOT NULL GROUP BY location_id)
SELECT l.location_id, l.lat AS requested_lat, l.lon AS requested_lon, n.rlat AS returned_lat, n.rlon AS returned_lon,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(n.rlat) - radians(l.lat)) / 2), 2)
         + cos(radians(l.lat)) * cos(radians(n.rlat)) * pow(sin((radians(n.rlon) - radians(l.lon)) / 2), 2))) AS distance_km
FROM locations l JOIN n ON n.location_id = l.location_id
WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL"""

REQUEST_PLAN_SQL = """
SELECT location_id, city, lat AS latitude, lon AS longitude,
       strftime(DATE '2025-07-01' - 7, '%Y-%m-%d') AS start_date, '2025-07-01' AS end_date,
       'temperature_2m_max,temperature_2m_min,precipitation_sum,wind_speed_10m_max' AS daily,
       'auto' AS timezone
FROM locations"""

OUT_OF_ORDER_LANDINGS_SQL = f"""WITH {ATTEMPTS_CTE},
f AS (SELECT source_file, city, landed_at FROM attempts WHERE http_status = 200)
SELECT a.source_file, a.city, a.landed_at, count(*)::BIGINT AS newer_landed_before,
       floor(epoch_us(a.landed_at - min(b.landed_at)) / 1000000)::BIGINT AS lateness_seconds
FROM f a JOIN f b ON a.city = b.city AND b.source_file > a.source_file AND b.landed_at < a.landed_at
GROUP BY 1, 2, 3"""

CITY_DAY_CHANGES_SQL = f"""WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE},
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY date, city ORDER BY source_file ASC, temp_max_celsius ASC NULLS FIRST,
      temp_min_celsius ASC NULLS FIRST, precipitation_mm ASC NULLS FIRST, wind_speed_max_kmh ASC NULLS FIRST) AS a,
    row_number() OVER (PARTITION BY date, city ORDER BY source_file DESC, temp_max_celsius DESC NULLS LAST,
      temp_min_celsius DESC NULLS LAST, precipitation_mm DESC NULLS LAST, wind_speed_max_kmh DESC NULLS LAST) AS z,
    count(DISTINCT source_file) OVER (PARTITION BY date, city) AS n_files
  FROM snap_silver WHERE date IS NOT NULL)
SELECT f.date, f.city, f.n_files::BIGINT AS n_files, f.source_file AS first_file, l.source_file AS final_file,
       f.temp_max_celsius AS first_temp_max, l.temp_max_celsius AS final_temp_max,
       f.temp_min_celsius AS first_temp_min, l.temp_min_celsius AS final_temp_min,
       f.precipitation_mm AS first_precipitation, l.precipitation_mm AS final_precipitation,
       f.wind_speed_max_kmh AS first_wind_speed_max, l.wind_speed_max_kmh AS final_wind_speed_max,
       l.temp_min_celsius - f.temp_min_celsius AS temp_min_change,
       l.temp_max_celsius - f.temp_max_celsius AS temp_max_change
FROM r f JOIN r l ON f.date = l.date AND f.city = l.city AND f.a = 1 AND l.z = 1"""

_MEASURES = "temp_max_celsius, temp_min_celsius, precipitation_mm, wind_speed_max_kmh"
_GREATEST_MEASURES = ", ".join(f"r.{m} DESC NULLS LAST" for m in _MEASURES.split(", "))

# For each time at which a file with the place-day landed, the newest row landed by then.
_HISTORY = f"""WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE},
landed AS (SELECT s.*, f.landed_at FROM snap_silver s JOIN files f USING (source_file)),
times AS (SELECT DISTINCT date, city, landed_at FROM landed),
newest AS (
  SELECT t.date, t.city, t.landed_at, r.source_file, {', '.join('r.' + m for m in _MEASURES.split(', '))}
  FROM times t JOIN landed r ON r.city = t.city AND r.date IS NOT DISTINCT FROM t.date AND r.landed_at <= t.landed_at
  QUALIFY row_number() OVER (PARTITION BY t.date, t.city, t.landed_at ORDER BY r.source_file DESC, {_GREATEST_MEASURES}) = 1),
changes AS (
  SELECT * FROM newest
  QUALIFY lag(source_file) OVER (PARTITION BY date, city ORDER BY landed_at) IS DISTINCT FROM source_file),
history AS (
  SELECT date, city, source_file, {_MEASURES}, landed_at AS valid_from,
         lead(landed_at) OVER (PARTITION BY date, city ORDER BY landed_at) AS valid_to
  FROM changes)"""

CITY_DAY_HISTORY_SQL = f"{_HISTORY} SELECT * FROM history"

POINT_IN_TIME_TRAINING_SQL = f"""{_HISTORY},
evening AS (
  SELECT d.city, d.date, {', '.join('d.' + m for m in _MEASURES.split(', '))}, n.temp_min_celsius AS label_min_celsius
  FROM history d JOIN history n ON n.city = d.city AND n.date = d.date + 1 AND n.valid_to IS NULL
  WHERE d.valid_from <= d.date + 1 AND (d.valid_to IS NULL OR d.date + 1 < d.valid_to) AND n.temp_min_celsius IS NOT NULL)
SELECT e.city, e.date, {', '.join('e.' + m for m in _MEASURES.split(', '))}, p.temp_min_celsius AS previous_min_celsius, label_min_celsius
FROM evening e LEFT JOIN history p ON p.city = e.city AND p.date = e.date - 1
  AND p.valid_from <= e.date + 1 AND (p.valid_to IS NULL OR e.date + 1 < p.valid_to)"""

# Exact counts; the job estimates the last two.
ARCHIVE_GROWTH_SQL = f"""WITH {FILES_CTE}, {SNAPSHOT_ROWS_CTE},
landed AS (SELECT date_trunc('month', f.landed_at)::DATE AS month, s.date, s.city
           FROM snap_silver s JOIN files f USING (source_file) WHERE date IS NOT NULL)
SELECT m.month, (SELECT count(*) FROM landed l WHERE l.month = m.month)::BIGINT AS new_rows,
       (SELECT count(DISTINCT (date, city)) FROM landed l WHERE l.month <= m.month)::DOUBLE AS city_days_to_date,
       (SELECT count(DISTINCT city) FROM landed l WHERE l.month <= m.month)::DOUBLE AS cities_to_date
FROM (SELECT DISTINCT month FROM landed) m"""

SILENCE_ALERTS_SQL = """
WITH reports AS (
  SELECT DISTINCT location_id, run_ts FROM snapshots WHERE http_status = 200 AND payload IS NOT NULL),
following AS (
  SELECT *, lead(run_ts) OVER (PARTITION BY location_id ORDER BY run_ts) AS resumed_at FROM reports)
SELECT location_id, run_ts AS silent_since, run_ts + INTERVAL 72 HOUR AS alert_at, resumed_at FROM following
WHERE coalesce(resumed_at, (SELECT max(run_ts) FROM snapshots)) > run_ts + INTERVAL 72 HOUR"""

RAIN_RETURN_LEVELS_SQL = f"""{_COMBINED_GOLD},
days AS (SELECT city, precipitation_mm - 10 AS x, is_heavy_rain FROM gold WHERE date IS NOT NULL AND precipitation_mm IS NOT NULL),
counted AS (SELECT city, count(*)::BIGINT AS n_days, sum(is_heavy_rain)::BIGINT AS n_events FROM days GROUP BY city),
sorted AS (SELECT city, x, row_number() OVER (PARTITION BY city ORDER BY x) AS j, count(*) OVER (PARTITION BY city) AS n
           FROM days WHERE is_heavy_rain = 1),
moments AS (SELECT city, avg(x) AS l1, 2 * sum((j - 1) / (n - 1) * x) / any_value(n) - avg(x) AS l2
            FROM sorted WHERE n >= 10 GROUP BY city HAVING min(x) < max(x)),
fitted AS (SELECT city, l1 / l2 - 2 AS shape, (l1 / l2 - 1) * l1 AS scale FROM moments),
levels AS (SELECT *, 10 * 365.25 * n_events / n_days AS m10, 50 * 365.25 * n_events / n_days AS m50
           FROM counted LEFT JOIN fitted USING (city))
SELECT city, n_days, n_events, shape, scale,
       CASE WHEN shape = 0 THEN 10 + scale * ln(m10) ELSE 10 + scale / shape * (1 - pow(m10, -shape)) END AS level_10y_mm,
       CASE WHEN shape = 0 THEN 10 + scale * ln(m50) ELSE 10 + scale / shape * (1 - pow(m50, -shape)) END AS level_50y_mm
FROM levels"""

# The test statistic; DuckDB has no incomplete gamma function for the p-value.
KRUSKAL_WALLIS_SQL = f"""{_GOLD_CHAIN},
ranked AS (
  SELECT city, rank() OVER (ORDER BY temp_min_celsius) + (count(*) OVER (PARTITION BY temp_min_celsius) - 1) / 2 AS r,
         count(*) OVER (PARTITION BY temp_min_celsius) AS t, count(*) OVER () AS n
  FROM gold WHERE temp_min_celsius IS NOT NULL),
groups AS (SELECT sum(r) * sum(r) / count(*) AS part, sum(t * t - 1.0) AS tied, any_value(n)::DOUBLE AS n FROM ranked GROUP BY city)
SELECT any_value(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_groups,
       (12 / (any_value(n) * (any_value(n) + 1)) * sum(part) - 3 * (any_value(n) + 1))
         / (1 - sum(tied) / (pow(any_value(n), 3) - any_value(n))) AS h_statistic, count(*)::BIGINT - 1 AS df
FROM groups"""

_PLACES_CTE = """
places AS (SELECT city, arg_max(latitude, date) AS lat, arg_max(longitude, date) AS lon FROM gold
              WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY city),
distances AS (
  SELECT a.city, b.city AS other, 2 * 6371.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) AS km
  FROM places a JOIN places b ON a.city <> b.city)"""

GAP_FILLED_CITY_DAYS_SQL = f"""{_COMBINED_GOLD}, {_PLACES_CTE},
known AS (SELECT city, date, temp_min_celsius AS t FROM gold WHERE date IS NOT NULL AND temp_min_celsius IS NOT NULL),
means AS (SELECT city, avg(t) AS mean FROM known JOIN places USING (city) GROUP BY city),
spans AS (SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM gold
          WHERE date IS NOT NULL GROUP BY city),
gaps AS (SELECT s.city, s.date, mean FROM spans s JOIN means USING (city) ANTI JOIN known k ON k.city = s.city AND k.date = s.date),
near AS (
  SELECT g.city, g.date, km, k.t - m.mean AS departure
  FROM gaps g JOIN distances d USING (city) JOIN known k ON k.city = d.other AND k.date = g.date JOIN means m ON m.city = k.city
  QUALIFY row_number() OVER (PARTITION BY g.city, g.date ORDER BY km, d.other) <= 5)
SELECT g.city, g.date, any_value(g.mean) + sum(departure / (1 + km)) / sum(1 / (1 + km)) AS temp_min_celsius,
       count(km)::INTEGER AS n_neighbours, min(km) AS nearest_km
FROM gaps g LEFT JOIN near n ON n.city = g.city AND n.date = g.date GROUP BY g.city, g.date"""
