"""Reference SQL (DuckDB) for the stay report and warm-filter queries."""

from staylens.plans.common_sql import BOOKINGS_MARKED_CTE, WEATHER_TABLE_CTE, with_ctes

# Kept 2016 bookings: warm winning reading for exactly the check-in text.
_WARM_MARKED = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, warm_marked AS (
  SELECT b.*, w.avg_temp
  FROM bookings_marked b
  JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date
  WHERE b.year = 2016 AND w.avg_temp > 0 AND NOT isnan(w.avg_temp)
),
newest AS (
  SELECT rtrim(rtrim(strftime(max(timestamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS ts
  FROM weather_messages
)
"""

HOTEL_STAY_REPORT_SQL = _WARM_MARKED + """
SELECT hotel_key AS hotel_id,
       count(*) AS all_cnt,
       count(*) FILTER (WHERE has_children) AS cnt_chld_ext,
       count(*) FILTER (WHERE stay_type = 0) AS cnt_err,
       count(*) FILTER (WHERE stay_type = 1) AS cnt_shrt,
       count(*) FILTER (WHERE stay_type = 2) AS cnt_stnd,
       count(*) FILTER (WHERE stay_type = 3) AS cnt_stnd_ext,
       count(*) FILTER (WHERE stay_type = 4) AS cnt_long_ext,
       (SELECT ts FROM newest) AS timestamp
FROM warm_marked GROUP BY hotel_key
"""

HOTEL_STAY_REPORT_LITERAL_SQL = _WARM_MARKED + """
SELECT * FROM (
  SELECT hotel_key AS hotel_id,
         count(*) AS all_cnt,
         count(*) FILTER (WHERE has_children) AS cnt_chld_ext,
         count(*) FILTER (WHERE stay_type = 0) AS cnt_err,
         count(*) FILTER (WHERE stay_type = 1) AS cnt_shrt,
         count(*) FILTER (WHERE stay_type = 2) AS cnt_stnd,
         count(*) FILTER (WHERE stay_type = 2) AS cnt_stnd_ext,
         count(*) FILTER (WHERE stay_type = 2) AS cnt_long_ext,
         (SELECT ts FROM newest) AS timestamp
  FROM warm_marked GROUP BY hotel_key
) WHERE all_cnt > 0 AND cnt_chld_ext > 0 AND cnt_err > 0 AND cnt_shrt > 0 AND cnt_stnd > 0
"""

HOTEL_STAY_REPORT_BY_YEAR_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
SELECT b.year, b.hotel_key AS hotel_id,
       count(*) AS all_cnt,
       count(*) FILTER (WHERE has_children) AS cnt_chld_ext,
       count(*) FILTER (WHERE stay_type = 0) AS cnt_err,
       count(*) FILTER (WHERE stay_type = 1) AS cnt_shrt,
       count(*) FILTER (WHERE stay_type = 2) AS cnt_stnd,
       count(*) FILTER (WHERE stay_type = 3) AS cnt_stnd_ext,
       count(*) FILTER (WHERE stay_type = 4) AS cnt_long_ext
FROM bookings_marked b
JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date
WHERE w.avg_temp > 0 AND NOT isnan(w.avg_temp)
GROUP BY b.year, b.hotel_key
"""

WARM_MARKED_BOOKINGS_SQL = _WARM_MARKED + """
SELECT id, hotel_key AS hotel_id, srch_ci, srch_co, nights, stay_type, has_children, avg_temp
FROM warm_marked
"""

WARM_BOOKED_HOTELS_SQL = _WARM_MARKED + """
SELECT DISTINCT hotel_key AS hotel_id FROM warm_marked
"""

STAY_CLASS_JOIN_SQL = _WARM_MARKED + """
SELECT m.id, m.hotel_key AS hotel_id, m.srch_ci, m.srch_co, c.stay_type
FROM warm_marked m JOIN bookings_marked c ON c.year = 2016 AND m.id = c.id
"""

REPORT_LITERAL_DIFF_SQL = _WARM_MARKED + """
, r AS (
  SELECT hotel_key AS hotel_id, count(*) AS all_cnt,
         count(*) FILTER (WHERE has_children) AS chld,
         count(*) FILTER (WHERE stay_type = 0) AS err,
         count(*) FILTER (WHERE stay_type = 1) AS shrt,
         count(*) FILTER (WHERE stay_type = 2) AS stnd,
         count(*) FILTER (WHERE stay_type = 3) AS ext,
         count(*) FILTER (WHERE stay_type = 4) AS lng
  FROM warm_marked GROUP BY hotel_key
)
SELECT hotel_id, (chld > 0 AND err > 0 AND shrt > 0 AND stnd > 0) AS in_literal,
       CASE WHEN chld > 0 AND err > 0 AND shrt > 0 AND stnd > 0 THEN stnd - ext END AS ext_diff,
       CASE WHEN chld > 0 AND err > 0 AND shrt > 0 AND stnd > 0 THEN stnd - lng END AS long_diff
FROM r
"""

BOOKINGS_WITHOUT_WEATHER_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
SELECT id, hotel_id, srch_ci,
       CASE WHEN hotel_key IS NULL THEN 'bad_hotel_id'
            WHEN NOT EXISTS (SELECT 1 FROM weather_table w WHERE w.hotel_id = b.hotel_key) THEN 'hotel_without_weather'
            ELSE 'day_without_weather' END AS reason
FROM bookings_marked b
WHERE year = 2016 AND (hotel_key IS NULL OR NOT EXISTS (
  SELECT 1 FROM weather_table w WHERE w.hotel_id = b.hotel_key AND w.wthr_date = b.srch_ci))
"""

CHILDREN_SHARE_BY_CLASS_SQL = _WARM_MARKED + """
SELECT stay_type, count(*) AS bookings, count(*) FILTER (WHERE has_children) AS with_children,
       count(*) FILTER (WHERE has_children) / count(*) AS share
FROM warm_marked GROUP BY stay_type
"""

TOP_HOTELS_BY_WARM_BOOKINGS_SQL = _WARM_MARKED + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hotel_key) AS INTEGER) AS rank,
       hotel_key AS hotel_id, count(*) AS all_cnt
FROM warm_marked GROUP BY hotel_key
ORDER BY all_cnt DESC, hotel_id LIMIT 10
"""

WARM_THRESHOLD_SWEEP_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, j AS (
  SELECT b.hotel_key, b.has_children, w.avg_temp
  FROM bookings_marked b JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date
  WHERE b.year = 2016 AND NOT isnan(w.avg_temp)
),
t AS (SELECT CAST(unnest([-10, -5, 0, 5, 10, 15, 20]) AS DOUBLE) AS threshold)
SELECT t.threshold,
       count(j.hotel_key) AS kept,
       count(DISTINCT j.hotel_key) AS hotels,
       count(j.hotel_key) FILTER (WHERE j.has_children) AS with_children
FROM t LEFT JOIN j ON j.avg_temp > t.threshold
GROUP BY t.threshold
"""

MARKED_BOOKINGS_PREVIEW_SQL = _WARM_MARKED + """
SELECT id, srch_ci, srch_co, CAST(stay_type AS VARCHAR) AS stay_type
FROM warm_marked ORDER BY hotel_key, id NULLS LAST, srch_ci NULLS LAST, srch_co NULLS LAST LIMIT 20
"""

CHANNEL_STAY_MIX_SQL = _WARM_MARKED + """
SELECT trim(channel) AS channel, trim(is_mobile) AS is_mobile, trim(is_package) AS is_package,
       count(*) AS bookings,
       count(*) FILTER (WHERE has_children) AS with_children,
       count(*) FILTER (WHERE stay_type = 0) AS erroneous,
       count(*) FILTER (WHERE stay_type = 1) AS short,
       count(*) FILTER (WHERE stay_type = 2) AS standard,
       count(*) FILTER (WHERE stay_type = 3) AS extended,
       count(*) FILTER (WHERE stay_type = 4) AS long,
       count(*) FILTER (WHERE stay_type = 4) / count(*) AS long_share
FROM warm_marked
GROUP BY 1, 2, 3
"""

DESTINATION_WARM_SHARE_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
SELECT trim(b.srch_destination_id) AS destination,
       count(*) AS bookings,
       count(*) FILTER (WHERE w.avg_temp > 0 AND NOT isnan(w.avg_temp)) AS warm_bookings,
       count(*) FILTER (WHERE w.avg_temp > 0 AND NOT isnan(w.avg_temp)) / count(*) AS warm_share
FROM bookings_marked b
LEFT JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date
WHERE b.year = 2016
GROUP BY 1
"""

HOTEL_STAY_REPORT_WEEKLY_SQL = _WARM_MARKED + """
SELECT hotel_key AS hotel_id,
       CAST(date_trunc('week', check_in) AS DATE) AS week_start,
       count(*) AS all_cnt,
       count(*) FILTER (WHERE has_children) AS cnt_chld_ext,
       count(*) FILTER (WHERE stay_type = 0) AS cnt_err,
       count(*) FILTER (WHERE stay_type = 1) AS cnt_shrt,
       count(*) FILTER (WHERE stay_type = 2) AS cnt_stnd,
       count(*) FILTER (WHERE stay_type = 3) AS cnt_stnd_ext,
       count(*) FILTER (WHERE stay_type = 4) AS cnt_long_ext
FROM warm_marked GROUP BY 1, 2
"""

_PUBLISHED = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, published AS (
  SELECT hotel_id, wthr_date, avg_temp FROM weather_checked
  WHERE reason IS NULL AND timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2017-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY hotel_id, wthr_date ORDER BY partition DESC, "offset" DESC) = 1
)
"""

STAY_REPORT_RESTATEMENT_SQL = _PUBLISHED + """
, kept AS (
  SELECT b.hotel_key AS hotel_id,
         coalesce(p.avg_temp > 0 AND NOT isnan(p.avg_temp), false) AS was,
         coalesce(w.avg_temp > 0 AND NOT isnan(w.avg_temp), false) AS is_now
  FROM bookings_marked b
  LEFT JOIN published p ON p.hotel_id = b.hotel_key AND p.wthr_date = b.srch_ci
  LEFT JOIN weather_table w ON w.hotel_id = b.hotel_key AND w.wthr_date = b.srch_ci
  WHERE b.year = 2016 AND b.hotel_key IS NOT NULL
)
SELECT hotel_id, count(*) FILTER (WHERE was) AS all_cnt_then, count(*) FILTER (WHERE is_now) AS all_cnt_now,
       count(*) FILTER (WHERE is_now AND NOT was) AS gained, count(*) FILTER (WHERE was AND NOT is_now) AS lost
FROM kept GROUP BY hotel_id HAVING bool_or(was <> is_now)
"""

_BEST_CLASS = "CASE greatest({0}1, {0}2, {0}3, {0}4) WHEN 0 THEN NULL WHEN {0}1 THEN 1 WHEN {0}2 THEN 2 WHEN {0}3 THEN 3 ELSE 4 END"

HOTEL_STAY_PREFERENCE_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, c AS (
  SELECT hotel_key AS hotel_id, has_children,
         """ + ", ".join(f"count(*) FILTER (WHERE stay_type = {k}) AS n{k}, count(*) FILTER (WHERE stay_type = {k} AND year = 2016) AS s{k}" for k in range(5)) + """
  FROM bookings_marked b JOIN weather_table w ON w.hotel_id = b.hotel_key AND w.wthr_date = b.srch_ci
  WHERE year IN (2016, 2017) AND avg_temp > 0 AND NOT isnan(avg_temp) GROUP BY ALL
)
SELECT hotel_id, has_children, n0 AS cnt_err, n1 AS cnt_shrt, n2 AS cnt_stnd, n3 AS cnt_stnd_ext, n4 AS cnt_long_ext,
       """ + _BEST_CLASS.format("n") + " AS preferred, " + _BEST_CLASS.format("s") + """ AS preferred_2016
FROM c
"""
