"""Reference SQL (DuckDB) for the catalogue-joined reports."""

from staylens.plans.common_sql import BOOKINGS_MARKED_CTE, HOTEL_DECODED_CTE, WEATHER_TABLE_CTE, with_ctes

_MARKED_WITH_HOTEL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE, HOTEL_DECODED_CTE) + """
, warm_marked AS (
  SELECT b.*, w.avg_temp FROM bookings_marked b
  JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date
  WHERE b.year = 2016 AND w.avg_temp > 0 AND NOT isnan(w.avg_temp)
),
placed AS (
  SELECT m.*, c.name,
         CASE WHEN c.id IS NULL THEN 'unknown' ELSE c.country END AS country,
         CASE WHEN c.id IS NULL THEN 'unknown' ELSE c.city END AS city
  FROM warm_marked m LEFT JOIN hotel_catalogue c ON m.hotel_key = c.id
),
report AS (
  SELECT hotel_key AS hotel_id,
         count(*) AS all_cnt,
         count(*) FILTER (WHERE has_children) AS cnt_chld_ext,
         count(*) FILTER (WHERE stay_type = 0) AS cnt_err,
         count(*) FILTER (WHERE stay_type = 1) AS cnt_shrt,
         count(*) FILTER (WHERE stay_type = 2) AS cnt_stnd,
         count(*) FILTER (WHERE stay_type = 3) AS cnt_stnd_ext,
         count(*) FILTER (WHERE stay_type = 4) AS cnt_long_ext
  FROM warm_marked GROUP BY hotel_key
)
"""

REPORT_WITH_HOTEL_DETAILS_SQL = _MARKED_WITH_HOTEL + """
SELECT r.hotel_id, c.name, c.country, c.city, r.all_cnt, r.cnt_chld_ext, r.cnt_err, r.cnt_shrt,
       r.cnt_stnd, r.cnt_stnd_ext, r.cnt_long_ext
FROM report r LEFT JOIN hotel_catalogue c ON r.hotel_id = c.id
"""

COUNTRY_CITY_ROLLUP_SQL = _MARKED_WITH_HOTEL + """
SELECT country, city, count(*) AS bookings, count(*) FILTER (WHERE has_children) AS with_children,
       count(DISTINCT hotel_key) AS hotels
FROM placed GROUP BY ROLLUP (country, city)
"""

STAY_CLASS_CUBE_SQL = _MARKED_WITH_HOTEL + """
SELECT country, stay_type, count(*) AS bookings, avg(nights) AS avg_nights
FROM placed GROUP BY CUBE (country, stay_type)
"""

TOP_HOTELS_PER_COUNTRY_SQL = _MARKED_WITH_HOTEL + """
SELECT * FROM (
  SELECT c.country, CAST(row_number() OVER (PARTITION BY c.country ORDER BY r.all_cnt DESC, r.hotel_id) AS INTEGER) AS rank,
         r.hotel_id, c.name, r.all_cnt
  FROM report r JOIN hotel_catalogue c ON r.hotel_id = c.id
) WHERE rank <= 3
"""
