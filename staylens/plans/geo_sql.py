"""Reference SQL of the location queries."""

from staylens.plans.common_sql import BOOKINGS_MARKED_CTE, HOTEL_DECODED_CTE, WEATHER_TABLE_CTE, with_ctes

NEIGHBOUR_WEATHER_FILL_SQL = with_ctes(WEATHER_TABLE_CTE, BOOKINGS_MARKED_CTE, HOTEL_DECODED_CTE) + """
, placed AS (
  SELECT id, radians(latitude) AS lat, radians(longitude) AS lon FROM hotel_catalogue
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
readings AS (SELECT hotel_id, wthr_date, avg_temp, lat, lon FROM weather_table JOIN placed ON hotel_id = id WHERE NOT isnan(avg_temp)),
missing AS (
  SELECT hotel_key AS hotel_id, srch_ci, count(*) AS bookings, any_value(lat) AS lat, any_value(lon) AS lon
  FROM bookings_marked b JOIN placed p ON hotel_key = p.id
  WHERE year = 2016 AND srch_ci IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.hotel_id = b.hotel_key AND r.wthr_date = b.srch_ci)
  GROUP BY ALL
),
pairs AS (
  SELECT m.hotel_id, m.srch_ci, r.hotel_id AS near, r.avg_temp AS temp,
         2 * 6371.0 * asin(least(1, sqrt(sin((r.lat - m.lat) / 2) ** 2 + cos(m.lat) * cos(r.lat) * sin((r.lon - m.lon) / 2) ** 2))) AS km
  FROM missing m JOIN readings r ON r.wthr_date = m.srch_ci AND r.hotel_id <> m.hotel_id
),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY hotel_id, srch_ci ORDER BY km, near) = 1)
SELECT hotel_id, srch_ci, bookings, near AS neighbour_id, km AS distance_km, temp AS avg_temp, coalesce(temp > 0, false) AS warm
FROM missing LEFT JOIN best USING (hotel_id, srch_ci)
"""
