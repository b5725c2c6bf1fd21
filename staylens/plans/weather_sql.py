"""Reference SQL (DuckDB) for the weather queries; see :mod:`common_sql`."""

from staylens.plans.common_sql import BOOKINGS_MARKED_CTE, WEATHER_DECODED_CTE, WEATHER_TABLE_CTE, with_ctes

WEATHER_MESSAGE_DECODE_SQL = with_ctes(WEATHER_DECODED_CTE) + """
SELECT partition, "offset", hotel_id, wthr_date, avg_temp, reason IS NULL AS is_valid, raw
FROM weather_checked
"""

WEATHER_MESSAGE_QUARANTINE_SQL = with_ctes(WEATHER_DECODED_CTE) + """
SELECT partition, "offset", raw AS text, reason FROM weather_checked WHERE reason IS NOT NULL
"""

WEATHER_TABLE_SQL = with_ctes(WEATHER_TABLE_CTE) + """
SELECT hotel_id, wthr_date, avg_temp FROM weather_table
"""

WARM_HOTEL_DAYS_SQL = with_ctes(WEATHER_TABLE_CTE) + """
SELECT hotel_id, wthr_date, avg_temp FROM weather_table WHERE avg_temp > 0 AND NOT isnan(avg_temp)
"""

WEATHER_COVERAGE_SQL = with_ctes(WEATHER_TABLE_CTE) + """
SELECT count(DISTINCT hotel_id) AS hotels,
       count(*) AS hotel_days,
       count(*) FILTER (WHERE avg_temp > 0 AND NOT isnan(avg_temp)) AS warm_days,
       count(*) FILTER (WHERE avg_temp = 0) AS zero_days,
       (SELECT count(*) FROM weather_checked WHERE reason IS NOT NULL) AS invalid_messages
FROM weather_table
"""

WEATHER_CORRECTIONS_SQL = with_ctes(WEATHER_DECODED_CTE) + """
, v AS (SELECT * FROM weather_checked WHERE reason IS NULL),
g AS (
  SELECT hotel_id, wthr_date, count(*) AS messages,
         arg_min(avg_temp, partition * 1000000000000 + "offset") AS first_avg,
         arg_max(avg_temp, partition * 1000000000000 + "offset") AS last_avg
  FROM v GROUP BY hotel_id, wthr_date
)
SELECT hotel_id, wthr_date, messages, first_avg, last_avg,
       NOT (first_avg = last_avg OR (isnan(first_avg) AND isnan(last_avg))) AS changed
FROM g WHERE messages >= 2
"""

HOTEL_WEATHER_MONTHLY_SQL = with_ctes(WEATHER_TABLE_CTE) + r"""
, r AS (
  SELECT hotel_id, TRY_CAST(wthr_date AS DATE) AS day, avg_temp FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
    AND NOT isnan(avg_temp)
)
SELECT hotel_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       avg(avg_temp) AS avg_temp, min(avg_temp) AS min_temp, max(avg_temp) AS max_temp,
       count(*) FILTER (WHERE avg_temp > 0) AS warm_days
FROM r GROUP BY 1, 2
"""

TEMPERATURE_ROLLING_WEEK_SQL = with_ctes(WEATHER_TABLE_CTE) + r"""
, r AS (
  SELECT hotel_id, TRY_CAST(wthr_date AS DATE) AS day, avg_temp FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
    AND NOT isnan(avg_temp)
)
SELECT a.hotel_id, a.day, a.avg_temp, avg(b.avg_temp) AS rolling_avg, CAST(count(*) AS INTEGER) AS readings
FROM r a JOIN r b ON a.hotel_id = b.hotel_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.hotel_id, a.day, a.avg_temp
"""

_WARM_RUNS_CTE = r"""
w AS (
  SELECT hotel_id, TRY_CAST(wthr_date AS DATE) AS day FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
    AND avg_temp > 0 AND NOT isnan(avg_temp)
),
s AS (
  SELECT a.hotel_id, a.day AS start_day FROM w a
  WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.hotel_id = a.hotel_id AND b.day = a.day - 1)
),
e AS (
  SELECT a.hotel_id, a.day AS end_day FROM w a
  WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.hotel_id = a.hotel_id AND b.day = a.day + 1)
),
runs AS (
  SELECT s.hotel_id, s.start_day, min(e.end_day) AS end_day
  FROM s JOIN e ON s.hotel_id = e.hotel_id AND e.end_day >= s.start_day
  GROUP BY s.hotel_id, s.start_day
)
"""

WARM_DAY_STREAKS_SQL = with_ctes(WEATHER_TABLE_CTE, _WARM_RUNS_CTE) + """
SELECT hotel_id,
       CAST(max(end_day - start_day + 1) AS INTEGER) AS longest,
       arg_min(start_day, (-(end_day - start_day), start_day)) AS start_day,
       count(*) AS streaks
FROM runs GROUP BY hotel_id
"""

PARALLEL_WEATHER_LOAD_SQL = with_ctes(WEATHER_DECODED_CTE) + """
, last AS (
  SELECT partition FROM weather_checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_id, wthr_date ORDER BY partition DESC, "offset" DESC) = 1
)
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid,
       (SELECT count(*) FROM last WHERE last.partition = w.partition) AS rows_kept
FROM weather_checked w GROUP BY partition
"""

STAYS_IN_WARM_SPELLS_SQL = with_ctes(WEATHER_TABLE_CTE, _WARM_RUNS_CTE, BOOKINGS_MARKED_CTE.replace("FROM bookings\n", "FROM (SELECT DISTINCT * FROM bookings)\n")) + """
SELECT b.id, b.hotel_key AS hotel_id, b.check_in, b.check_out, r.start_day AS spell_start, r.end_day AS spell_end,
       CAST(len(list_filter(range(0, b.nights), lambda n: b.check_in + CAST(n AS INTEGER) BETWEEN r.start_day AND r.end_day)) AS INTEGER) AS warm_days
FROM bookings_marked b JOIN runs r ON b.hotel_key = r.hotel_id AND r.start_day < b.check_out AND r.end_day >= b.check_in
WHERE b.year = 2016 AND b.nights BETWEEN 1 AND 30
"""

WEATHER_ANOMALIES_SQL = with_ctes(WEATHER_TABLE_CTE) + r"""
, r AS (
  SELECT hotel_id, TRY_CAST(wthr_date AS DATE) AS day, avg_temp FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
    AND NOT isnan(avg_temp)
),
st AS (
  SELECT hotel_id, month(day) AS moy, count(*) AS n, avg(avg_temp) AS mean, stddev_pop(avg_temp) AS sd
  FROM r GROUP BY 1, 2 HAVING count(*) >= 10 AND stddev_pop(avg_temp) > 0
)
SELECT r.hotel_id, r.day, r.avg_temp, st.mean AS month_mean, (r.avg_temp - st.mean) / st.sd AS z
FROM r JOIN st ON r.hotel_id = st.hotel_id AND month(r.day) = st.moy
WHERE abs(r.avg_temp - st.mean) > 3 * st.sd
"""

TEMPERATURE_GAP_FILL_SQL = with_ctes(WEATHER_TABLE_CTE) + r"""
, r AS (
  SELECT hotel_id, TRY_CAST(wthr_date AS DATE) AS day, avg_temp FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
    AND NOT isnan(avg_temp)
),
span AS (SELECT hotel_id, min(day) AS d0, max(day) AS d1 FROM r GROUP BY hotel_id),
days AS (
  SELECT hotel_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span
),
nb AS (
  SELECT d.hotel_id, d.day, x.avg_temp AS own,
         (SELECT max(p.day) FROM r p WHERE p.hotel_id = d.hotel_id AND p.day < d.day) AS pd,
         (SELECT min(q.day) FROM r q WHERE q.hotel_id = d.hotel_id AND q.day > d.day) AS nd
  FROM days d LEFT JOIN r x ON x.hotel_id = d.hotel_id AND x.day = d.day
)
SELECT nb.hotel_id, nb.day,
       CASE WHEN own IS NOT NULL THEN own
            ELSE p.avg_temp + (n.avg_temp - p.avg_temp) * (nb.day - nb.pd) / (nb.nd - nb.pd) END AS avg_temp,
       own IS NULL AS filled
FROM nb
LEFT JOIN r p ON p.hotel_id = nb.hotel_id AND p.day = nb.pd
LEFT JOIN r n ON n.hotel_id = nb.hotel_id AND n.day = nb.nd
"""

LATE_WEATHER_MESSAGES_SQL = with_ctes(WEATHER_DECODED_CTE) + r"""
, v AS (
  SELECT *, TRY_CAST(wthr_date AS DATE) AS day FROM weather_checked
  WHERE reason IS NULL AND regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT partition, "offset", hotel_id, wthr_date, timestamp,
       (epoch_us(timestamp) - (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) / 3600000000.0 AS delay_hours
FROM v
WHERE day IS NOT NULL
  AND (epoch_us(timestamp) - (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) / 3600000000.0 > 72
"""
