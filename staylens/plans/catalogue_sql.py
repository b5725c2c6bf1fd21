"""Reference SQL (DuckDB) for the hotel topic and catalogue queries."""

from staylens.plans.common_sql import BOOKINGS_MARKED_CTE, HOTEL_DECODED_CTE, WEATHER_TABLE_CTE, with_ctes

HOTEL_CATALOGUE_SQL = with_ctes(HOTEL_DECODED_CTE) + """
SELECT * FROM hotel_catalogue
"""

HOTEL_CATALOGUE_LITERAL_SQL = r"""
WITH hotel_text AS (
  SELECT partition, "offset", decode(value) AS text FROM hotel_messages
),
hotel_framed AS (
  SELECT *,
         CASE WHEN strpos(text, chr(10)) > 0
                   AND strpos(substr(text, strpos(text, chr(10)) + 1), chr(10)) > 0
              THEN substr(substr(text, strpos(text, chr(10)) + 1), 1,
                          strpos(substr(text, strpos(text, chr(10)) + 1), chr(10)) - 1) END AS record
  FROM hotel_text
),
tk AS (
  SELECT *, string_split(record, ',') AS t, len(string_split(record, ',')) AS n FROM hotel_framed
),
num AS (
  SELECT *,
    regexp_full_match(regexp_replace(t[6], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(regexp_replace(t[7], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS first_ok
  FROM tk WHERE n >= 8
),
f AS (
  SELECT partition, "offset",
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS id,
         t[2] AS name, t[3] AS country, t[4] AS city,
         CASE WHEN first_ok THEN t[5] ELSE t[5] || t[n - 3] END AS address,
         regexp_replace(CASE WHEN first_ok THEN t[6] ELSE t[n - 2] END, '^\s+|\s+$', '', 'g') AS lon_t,
         regexp_replace(CASE WHEN first_ok THEN t[7] ELSE t[n - 1] END, '^\s+|\s+$', '', 'g') AS lat_t,
         CASE WHEN first_ok THEN array_to_string(t[8:], ',') ELSE t[n] END AS geohash
  FROM num
),
v AS (
  SELECT partition, "offset", id, name, country, city, address,
         CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lon_t AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lat_t AS DOUBLE) END AS latitude,
         geohash
  FROM f
)
SELECT id, name, country, city, address, longitude, latitude, geohash FROM v
WHERE id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY partition DESC, "offset" DESC) = 1
"""

HOTEL_RECORD_EXTRACT_SQL = with_ctes(HOTEL_DECODED_CTE) + """
SELECT partition, "offset", record, record IS NOT NULL AS framed FROM hotel_framed
"""

HOTEL_MESSAGE_DECODE_SQL = with_ctes(HOTEL_DECODED_CTE) + """
SELECT partition, "offset", id, name, country, city, address, longitude, latitude, geohash, raw,
       reason IS NULL AS is_valid, reason
FROM hotel_checked
"""

HOTEL_MESSAGE_QUARANTINE_SQL = with_ctes(HOTEL_DECODED_CTE) + """
SELECT partition, "offset", text, reason FROM hotel_checked WHERE reason IS NOT NULL
"""

HOTEL_TOPIC_PROFILE_SQL = with_ctes(HOTEL_DECODED_CTE) + """
SELECT count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid_messages,
       (SELECT count(*) FROM hotel_catalogue) AS catalogue_size
FROM hotel_checked
"""

TOPIC_MESSAGE_TEXT_SQL = """
WITH m AS (SELECT * FROM hotel_messages UNION ALL SELECT * FROM weather_messages)
SELECT topic, partition, "offset", decode(value) AS text,
       rtrim(rtrim(strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS ts
FROM m
"""

TOPIC_REPLAY_SQL = """
WITH m AS (
  SELECT *, timestamp >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2017-01-01 00:00:00+00' AS in_time
  FROM (SELECT * FROM hotel_messages UNION ALL SELECT * FROM weather_messages)
),
s AS (SELECT topic, partition, min("offset") AS a, max("offset") AS b FROM m WHERE in_time GROUP BY ALL)
SELECT topic, partition, "offset", timestamp, decode(value) AS text, in_time FROM m JOIN s USING (topic, partition) WHERE "offset" BETWEEN a AND b
"""

TOPIC_OFFSETS_SQL = """
WITH m AS (SELECT * FROM hotel_messages UNION ALL SELECT * FROM weather_messages)
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset, max(timestamp) AS max_timestamp
FROM m GROUP BY topic, partition
"""

HOTEL_CATALOGUE_HISTORY_SQL = with_ctes(HOTEL_DECODED_CTE) + """
, v AS (
  SELECT *, lag(struct_pack(name, country, city, address, longitude, latitude, geohash))
              OVER (PARTITION BY id ORDER BY partition, "offset") AS prev
  FROM hotel_checked WHERE reason IS NULL
),
s AS (
  SELECT * FROM v
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(name, country, city, address, longitude, latitude, geohash)
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY partition, "offset") AS version FROM s
)
SELECT id, CAST(version AS INTEGER) AS version, name, country, city, address, longitude, latitude, geohash,
       timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(timestamp) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM n
"""

ORPHAN_BOOKING_HOTELS_SQL = with_ctes(HOTEL_DECODED_CTE, BOOKINGS_MARKED_CTE) + """
SELECT hotel_key AS hotel_id, count(*) AS bookings FROM bookings_marked
WHERE hotel_key IS NOT NULL AND hotel_key NOT IN (SELECT id FROM hotel_catalogue)
GROUP BY hotel_key
"""

WEATHER_HOTELS_MISSING_CATALOGUE_SQL = with_ctes(HOTEL_DECODED_CTE, WEATHER_TABLE_CTE) + """
SELECT hotel_id, count(*) AS hotel_days, min(wthr_date) AS first_date, max(wthr_date) AS last_date
FROM weather_table WHERE hotel_id NOT IN (SELECT id FROM hotel_catalogue)
GROUP BY hotel_id
"""
