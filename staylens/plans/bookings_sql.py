"""Reference SQL (DuckDB) for the booking queries."""

from staylens.plans.common_sql import BOOKINGS_MARKED_CTE, WEATHER_TABLE_CTE, with_ctes
from staylens.sources.bookings import BOOKING_COLUMNS

_STRICT_CI = r"""CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(srch_ci AS DATE) END"""
_STRICT_CO = r"""CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(srch_co AS DATE) END"""

BOOKING_PROFILE_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT count(*) AS booking_rows,
       count(DISTINCT hotel_key) + max(CASE WHEN hotel_key IS NULL THEN 1 ELSE 0 END) AS distinct_hotels
FROM bookings_marked WHERE year = 2016
"""

STAY_CLASSIFICATION_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT id AS row_id, nights, stay_type FROM bookings_marked WHERE year = 2016
"""

LENIENT_BOOKING_DATES_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT id, srch_ci, srch_co, check_in, check_out, nights FROM bookings_marked
"""

CHILD_BOOKINGS_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT id, hotel_id, srch_children_cnt, year, children FROM bookings_marked WHERE children > 0
"""

BOOKINGS_OF_STAY_CLASS_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT id, hotel_id, srch_ci, srch_co, nights FROM bookings_marked WHERE year = 2016 AND stay_type = 2
"""

TYPED_BOOKINGS_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id_t,
         regexp_replace(hotel_id, '^\s+|\s+$', '', 'g') AS h_t,
         regexp_replace(srch_adults_cnt, '^\s+|\s+$', '', 'g') AS a_t,
         regexp_replace(srch_children_cnt, '^\s+|\s+$', '', 'g') AS c_t,
         regexp_replace(srch_rm_cnt, '^\s+|\s+$', '', 'g') AS r_t,
         regexp_replace(is_package, '^\s+|\s+$', '', 'g') AS p_t
  FROM bookings
)
SELECT CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS booking_id,
       CASE WHEN regexp_full_match(h_t, '[+-]?[0-9]+') THEN TRY_CAST(h_t AS BIGINT) END AS hotel_id,
       CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(date_time AS TIMESTAMP) END AS booked_at,
       """ + _STRICT_CI + """ AS check_in,
       """ + _STRICT_CO + r""" AS check_out,
       CASE WHEN regexp_full_match(a_t, '[+-]?[0-9]+') THEN TRY_CAST(a_t AS INTEGER) END AS adults,
       CASE WHEN regexp_full_match(c_t, '[+-]?[0-9]+') THEN TRY_CAST(c_t AS INTEGER) END AS children,
       CASE WHEN regexp_full_match(r_t, '[+-]?[0-9]+') THEN TRY_CAST(r_t AS INTEGER) END AS rooms,
       CASE WHEN p_t = '1' THEN true WHEN p_t = '0' THEN false END AS is_package,
       year
FROM t
"""

BOOKING_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT *, """ + _STRICT_CI + """ AS ci, """ + _STRICT_CO + r""" AS co,
         regexp_replace(hotel_id, '^\s+|\s+$', '', 'g') AS h_t,
         regexp_replace(srch_children_cnt, '^\s+|\s+$', '', 'g') AS c_t
  FROM bookings
),
f AS (
  SELECT *,
    list_filter([
      CASE WHEN id IS NULL OR regexp_replace(id, '^\s+|\s+$', '', 'g') = '' THEN 'null_id' END,
      CASE WHEN NOT coalesce(regexp_full_match(h_t, '[+-]?[0-9]+') AND TRY_CAST(h_t AS BIGINT) IS NOT NULL, false) THEN 'bad_hotel_id' END,
      CASE WHEN ci IS NULL THEN 'bad_check_in' END,
      CASE WHEN co IS NULL THEN 'bad_check_out' END,
      CASE WHEN ci IS NOT NULL AND co IS NOT NULL AND (co - ci < 0 OR co - ci > 30) THEN 'stay_out_of_range' END,
      CASE WHEN NOT coalesce(regexp_full_match(c_t, '[+-]?[0-9]+') AND TRY_CAST(c_t AS INTEGER) >= 0, false) THEN 'bad_children' END,
      CASE WHEN ci IS NOT NULL AND year(ci) <> year THEN 'year_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT id, hotel_id, srch_ci, srch_co, srch_children_cnt, year, reasons FROM f WHERE len(reasons) > 0
"""

DUPLICATE_BOOKING_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM bookings WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM d GROUP BY id HAVING sum(copies) >= 2
"""

BOOKING_DEDUP_SQL = """
SELECT DISTINCT id, date_time, site_name, posa_continent, user_location_country, user_location_region,
       user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci,
       srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id,
       srch_destination_type_id, hotel_id, year
FROM bookings
"""

PARTITION_YEAR_MISMATCH_SQL = """
SELECT id, srch_ci, year, year(""" + _STRICT_CI + """) AS check_in_year
FROM bookings WHERE year(""" + _STRICT_CI + """) <> year
"""

STAY_NIGHTS_HISTOGRAM_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT nights, min(stay_type) AS stay_type, count(*) AS bookings FROM bookings_marked GROUP BY nights
"""

MONTHLY_STAY_PIVOT_SQL = with_ctes(BOOKINGS_MARKED_CTE) + """
SELECT hotel_key, CAST(date_trunc('month', check_in) AS DATE) AS month,
       count(*) FILTER (WHERE stay_type = 0) AS c0,
       count(*) FILTER (WHERE stay_type = 1) AS c1,
       count(*) FILTER (WHERE stay_type = 2) AS c2,
       count(*) FILTER (WHERE stay_type = 3) AS c3,
       count(*) FILTER (WHERE stay_type = 4) AS c4,
       count(*) AS total
FROM bookings_marked WHERE hotel_key IS NOT NULL AND check_in IS NOT NULL GROUP BY 1, 2
"""

_DEDUP_MARKED = """
WITH bookings_distinct AS (SELECT DISTINCT * FROM bookings),
""" + BOOKINGS_MARKED_CTE.replace("FROM bookings\n", "FROM bookings_distinct\n") + ""

HOTEL_NIGHTLY_OCCUPANCY_SQL = _DEDUP_MARKED + r"""
, s AS (
  SELECT hotel_key, check_in, nights,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(srch_rm_cnt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                       THEN TRY_CAST(regexp_replace(srch_rm_cnt, '^\s+|\s+$', '', 'g') AS INTEGER) END, 1) AS rooms
  FROM bookings_marked WHERE hotel_key IS NOT NULL AND nights BETWEEN 1 AND 30
)
SELECT hotel_key, CAST(check_in + CAST(k AS INTEGER) AS DATE) AS night, count(*) AS bookings, sum(rooms)::BIGINT AS rooms
FROM s, range(0, 31) r(k) WHERE k < nights
GROUP BY 1, 2
"""

BOOKING_LEAD_TIME_STATS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM bookings),
t AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS hotel_key,
         CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(date_time AS TIMESTAMP) END AS booked_at,
         """ + _STRICT_CI + """ AS check_in
  FROM d
),
l AS (SELECT hotel_key, CAST(check_in - CAST(booked_at AS DATE) AS INTEGER) AS lead FROM t
      WHERE hotel_key IS NOT NULL AND booked_at IS NOT NULL AND check_in IS NOT NULL)
SELECT hotel_key, count(*) AS bookings, avg(lead) AS avg_lead, min(lead) AS min_lead, max(lead) AS max_lead,
       count(*) FILTER (WHERE lead = 0) AS same_day
FROM l GROUP BY hotel_key
"""

BOOKING_WEATHER_ENRICHMENT_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
SELECT b.id, b.hotel_key, b.srch_ci, b.year, w.avg_temp,
       coalesce(w.avg_temp > 0 AND NOT isnan(w.avg_temp), false) AS warm
FROM bookings_marked b LEFT JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date
"""

COLD_CHECKIN_SHARE_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, e AS (
  SELECT b.hotel_key, w.avg_temp FROM bookings_marked b
  JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date WHERE b.year = 2016
)
SELECT hotel_key, count(*) AS with_weather,
       count(*) FILTER (WHERE avg_temp <= 0 OR isnan(avg_temp)) AS cold,
       count(*) FILTER (WHERE avg_temp <= 0 OR isnan(avg_temp)) / count(*) AS cold_share
FROM e GROUP BY hotel_key
"""

TEMPERATURE_BAND_BOOKINGS_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, e AS (
  SELECT b.stay_type, w.avg_temp FROM bookings_marked b
  LEFT JOIN weather_table w ON b.hotel_key = w.hotel_id AND b.srch_ci = w.wthr_date WHERE b.year = 2016
)
SELECT CASE WHEN avg_temp IS NULL THEN 'none' WHEN isnan(avg_temp) THEN 'nan'
            ELSE CAST(CAST(floor(avg_temp / 5) * 5 AS BIGINT) AS VARCHAR) END AS band,
       stay_type, count(*) AS bookings
FROM e GROUP BY 1, 2
"""

ASOF_CHECKIN_WEATHER_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, r AS (
  SELECT hotel_id, TRY_CAST(wthr_date AS DATE) AS day, avg_temp FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
),
b AS (SELECT id, hotel_key, """ + _STRICT_CI + """ AS check_in FROM bookings_marked),
m AS (
  SELECT b.id, b.hotel_key, b.check_in, r.day AS reading_date, r.avg_temp,
         row_number() OVER (PARTITION BY b.rowid_ ORDER BY r.day DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM b) b
  LEFT JOIN r ON r.hotel_id = b.hotel_key AND r.day <= b.check_in AND r.day >= b.check_in - 7
)
SELECT id, hotel_key, check_in, reading_date, avg_temp, CAST(check_in - reading_date AS INTEGER) AS gap_days
FROM m WHERE rn = 1
"""

TEMPERATURE_BOOKING_CORRELATION_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE) + """
, r AS (
  SELECT hotel_id, wthr_date, avg_temp FROM weather_table
  WHERE regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
    AND NOT isnan(avg_temp)
),
c AS (SELECT hotel_key, srch_ci, count(*) AS n FROM bookings_marked
      WHERE hotel_key IS NOT NULL AND srch_ci IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT r.hotel_id, r.avg_temp, CAST(coalesce(c.n, 0) AS DOUBLE) AS checkins
  FROM r LEFT JOIN c ON c.hotel_key = r.hotel_id AND c.srch_ci = r.wthr_date
)
SELECT hotel_id, count(*) AS days, CAST(sum(checkins) AS BIGINT) AS checkins,
       CASE WHEN var_pop(avg_temp) > 0 AND var_pop(checkins) > 0 THEN corr(avg_temp, checkins) END AS corr
FROM d GROUP BY hotel_id HAVING count(*) >= 3
"""

PEAK_CONCURRENT_STAYS_SQL = """
SELECT hotel_key, peak, min(night) AS peak_night, nights
FROM (
  SELECT hotel_key, night, bookings,
         max(bookings) OVER (PARTITION BY hotel_key) AS peak,
         count(*) OVER (PARTITION BY hotel_key) AS nights
  FROM (""" + HOTEL_NIGHTLY_OCCUPANCY_SQL + """) occupancy
) per_night
WHERE bookings = peak
GROUP BY hotel_key, peak, nights
"""

REPEAT_GUEST_HOTELS_SQL = r"""
WITH keyed AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS hotel_key,
         CASE WHEN regexp_full_match(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS guest,
         year
  FROM bookings
),
per_guest AS (
  SELECT hotel_key, guest, count(*) AS n, count(DISTINCT year) AS years
  FROM keyed WHERE hotel_key IS NOT NULL AND guest IS NOT NULL
  GROUP BY hotel_key, guest
)
SELECT hotel_key, count(*) AS guests,
       count(*) FILTER (WHERE years > 1) AS repeat_guests,
       coalesce(sum(n) FILTER (WHERE years > 1), 0)::BIGINT AS repeat_bookings,
       count(*) FILTER (WHERE years > 1) / count(*) AS repeat_share
FROM per_guest GROUP BY hotel_key
"""

# Nights are listed one by one, so overlaps need no interval arithmetic.
GUEST_TRIPS_SQL = with_ctes(BOOKINGS_MARKED_CTE) + r"""
, s AS (
  SELECT row_number() OVER () AS stay, u AS user_id, check_in, check_out, hotel_key FROM (
    SELECT DISTINCT """ + ", ".join(BOOKING_COLUMNS) + r""", year, check_in, check_out, nights, hotel_key,
           CASE WHEN regexp_full_match(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS u
    FROM bookings_marked WHERE nights BETWEEN 1 AND 30)
  WHERE u IS NOT NULL
),
starts AS (
  SELECT DISTINCT user_id, check_in AS trip_start FROM s a WHERE NOT EXISTS (
    SELECT 1 FROM s b WHERE b.user_id = a.user_id AND b.check_in < a.check_in AND b.check_out >= a.check_in)
),
t AS (
  SELECT s.*, (SELECT max(trip_start) FROM starts WHERE starts.user_id = s.user_id AND trip_start <= s.check_in) AS trip_start FROM s
),
n AS (
  SELECT user_id, trip_start, count(*) FILTER (WHERE c > 1) AS double_nights FROM (
    SELECT user_id, trip_start, night, count(*) AS c
    FROM (SELECT user_id, trip_start, unnest(range(check_in, check_out, INTERVAL 1 DAY)) AS night FROM t) GROUP BY ALL)
  GROUP BY ALL
),
g AS (
  SELECT user_id, trip_start, max(check_out) AS trip_end, count(*) AS stays, count(DISTINCT hotel_key) AS hotels,
         CAST(max(check_out) - trip_start AS INTEGER) AS nights
  FROM t GROUP BY user_id, trip_start
)
SELECT user_id, trip_start, trip_end, stays, hotels, nights,
       CASE WHEN nights < 2 THEN 1 WHEN nights <= 7 THEN 2 WHEN nights <= 14 THEN 3 WHEN nights <= 30 THEN 4 ELSE 0 END AS stay_type,
       double_nights
FROM g JOIN n USING (user_id, trip_start)
"""

BOOKING_PACE_REPORT_SQL = with_ctes(BOOKINGS_MARKED_CTE.replace("FROM bookings\n", "FROM (SELECT DISTINCT * FROM bookings)\n")) + """
, s AS (
  SELECT hotel_key, check_in, nights, TRY_CAST(date_time AS TIMESTAMP) AS made,
         CASE WHEN check_in >= DATE '2017-01-01' AND check_in < DATE '2018-01-01' THEN 'coming'
              WHEN check_in >= DATE '2016-01-01' AND check_in < DATE '2017-01-01' THEN 'last' END AS part
  FROM bookings_marked
  WHERE nights BETWEEN 1 AND 30 AND hotel_key IS NOT NULL AND TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
c AS (
  SELECT hotel_key, make_date(2017, month(check_in), 1) AS month, part = 'coming' AND made < TIMESTAMP '2017-01-01' AS so_far,
         part = 'last' AND made < TIMESTAMP '2016-01-01' AS early, part = 'last' AS past, nights
  FROM s WHERE part IS NOT NULL
)
SELECT hotel_key AS hotel_id, month, count(*) FILTER (WHERE so_far) AS booked, CAST(coalesce(sum(nights) FILTER (WHERE so_far), 0) AS BIGINT) AS booked_nights,
       count(*) FILTER (WHERE early) AS last_booked, CAST(coalesce(sum(nights) FILTER (WHERE early), 0) AS BIGINT) AS last_booked_nights,
       count(*) FILTER (WHERE past) AS last_final
FROM c GROUP BY ALL HAVING count(*) FILTER (WHERE so_far OR past) > 0
"""
