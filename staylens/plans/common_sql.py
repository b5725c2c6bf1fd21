"""DuckDB SQL fragments shared by the reference SQL of the queries.

The reference SQL restates, independently of the Spark code, what a query
returns; the tests run it in DuckDB over the same tables (registered as views
``bookings``, ``hotel_messages`` and ``weather_messages``) and compare.
DuckDB differences handled here: ``NaN > 0`` is true in DuckDB, its regular
expressions have no look-ahead, and casts round rather than truncate.
"""

# Decoded weather messages: hotel_id, wthr_date, avg_temp, is_valid, reason.
WEATHER_DECODED_CTE = r"""
weather_text AS (
  SELECT partition, "offset", timestamp, decode(value) AS text
  FROM weather_messages
),
weather_cut AS (
  SELECT *, strpos(text, ',') AS c1,
         strpos(substr(text, strpos(text, ',') + 1), ',') AS c2r
  FROM weather_text
),
weather_parts AS (
  SELECT partition, "offset", timestamp, text,
         CASE WHEN c1 > 0 THEN substr(text, 1, c1 - 1) ELSE text END AS hotel_txt,
         CASE WHEN c1 > 0 AND c2r > 0 THEN substr(text, c1 + 1, c2r - 1) END AS date_txt,
         CASE WHEN c1 > 0 AND c2r > 0 THEN regexp_replace(substr(text, c1 + c2r + 1), '^\s+|\s+$', '', 'g') END AS avg_txt,
         (c1 > 0 AND c2r > 0) AS three
  FROM weather_cut
),
weather_decoded AS (
  SELECT partition, "offset", timestamp, text AS raw,
         CASE WHEN regexp_full_match(hotel_txt, '[+-]?[0-9]+') THEN TRY_CAST(hotel_txt AS BIGINT) END AS hotel_id,
         date_txt AS wthr_date,
         CASE WHEN regexp_full_match(avg_txt, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(avg_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(avg_txt AS DOUBLE)
         END AS avg_temp,
         three
  FROM weather_parts
),
weather_checked AS (
  SELECT *,
         CASE WHEN text_is_null OR NOT three THEN 'too_few_fields'
              WHEN hotel_id IS NULL THEN 'bad_hotel_id'
              WHEN avg_temp IS NULL THEN 'bad_avg' END AS reason
  FROM (SELECT *, raw IS NULL AS text_is_null FROM weather_decoded)
)
"""

# The daily weather table: last valid reading per (hotel_id, wthr_date).
WEATHER_TABLE_CTE = WEATHER_DECODED_CTE + r""",
weather_table AS (
  SELECT hotel_id, wthr_date, avg_temp FROM weather_checked
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_id, wthr_date ORDER BY partition DESC, "offset" DESC) = 1
)
"""

# Bookings with hotel_key, lenient dates, nights, stay_type and has_children.
BOOKINGS_MARKED_CTE = r"""
bookings_keyed AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS hotel_key,
         regexp_extract(srch_ci, '^[ \t]*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})([^0-9]|$)', ['y', 'm', 'd', 'rest']) AS ci_f,
         regexp_extract(srch_co, '^[ \t]*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})([^0-9]|$)', ['y', 'm', 'd', 'rest']) AS co_f,
         regexp_replace(srch_children_cnt, '^\s+|\s+$', '', 'g') AS child_txt
  FROM bookings
),
bookings_dated AS (
  SELECT *,
         CASE WHEN ci_f.y <> '' AND TRY_CAST(ci_f.y AS INTEGER) >= 0 THEN
           CAST(make_date(TRY_CAST(ci_f.y AS INTEGER), 1, 1) + to_months(TRY_CAST(ci_f.m AS INTEGER) - 1) AS DATE) + (TRY_CAST(ci_f.d AS INTEGER) - 1)
         END AS check_in,
         CASE WHEN co_f.y <> '' AND TRY_CAST(co_f.y AS INTEGER) >= 0 THEN
           CAST(make_date(TRY_CAST(co_f.y AS INTEGER), 1, 1) + to_months(TRY_CAST(co_f.m AS INTEGER) - 1) AS DATE) + (TRY_CAST(co_f.d AS INTEGER) - 1)
         END AS check_out,
         CASE WHEN regexp_full_match(child_txt, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(child_txt, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS children
  FROM bookings_keyed
),
bookings_marked AS (
  SELECT *,
         CAST(check_out - check_in AS INTEGER) AS nights,
         CASE WHEN check_out - check_in IS NULL THEN 0
              WHEN check_out - check_in < 2 THEN 1
              WHEN check_out - check_in <= 7 THEN 2
              WHEN check_out - check_in <= 14 THEN 3
              WHEN check_out - check_in <= 30 THEN 4
              ELSE 0 END AS stay_type,
         coalesce(TRY_CAST(regexp_extract(child_txt, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS HUGEINT) > 0, false) AS has_children
  FROM bookings_dated
)
"""

# Decoded hotel messages with the corrected address rule.
HOTEL_DECODED_CTE = r"""
hotel_text AS (
  SELECT partition, "offset", timestamp, decode(value) AS text FROM hotel_messages
),
hotel_framed AS (
  SELECT *,
         CASE WHEN strpos(text, chr(10)) > 0
                   AND strpos(substr(text, strpos(text, chr(10)) + 1), chr(10)) > 0
              THEN substr(substr(text, strpos(text, chr(10)) + 1), 1,
                          strpos(substr(text, strpos(text, chr(10)) + 1), chr(10)) - 1) END AS record
  FROM hotel_text
),
hotel_tokens AS (
  SELECT *, string_split(record, ',') AS t, len(string_split(record, ',')) AS n FROM hotel_framed
),
hotel_fields AS (
  SELECT partition, "offset", timestamp, text, record, n,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS id_v,
         t[2] AS name_v, t[3] AS country_v, t[4] AS city_v,
         array_to_string(t[5:n - 3], ',') AS address_v,
         regexp_replace(t[n - 2], '^\s+|\s+$', '', 'g') AS lon_txt,
         regexp_replace(t[n - 1], '^\s+|\s+$', '', 'g') AS lat_txt,
         t[n] AS geohash_v
  FROM hotel_tokens
),
hotel_decoded AS (
  SELECT partition, "offset", timestamp, text, record AS raw,
         CASE WHEN n >= 8 THEN id_v END AS id,
         CASE WHEN n >= 8 THEN name_v END AS name,
         CASE WHEN n >= 8 THEN country_v END AS country,
         CASE WHEN n >= 8 THEN city_v END AS city,
         CASE WHEN n >= 8 THEN address_v END AS address,
         CASE WHEN n >= 8 AND regexp_full_match(lon_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lon_txt AS DOUBLE) END AS longitude,
         CASE WHEN n >= 8 AND regexp_full_match(lat_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lat_txt AS DOUBLE) END AS latitude,
         CASE WHEN n >= 8 THEN geohash_v END AS geohash,
         n
  FROM hotel_fields
),
hotel_checked AS (
  SELECT *,
         CASE WHEN raw IS NULL THEN 'unframed'
              WHEN n < 8 THEN 'too_few_fields'
              WHEN id IS NULL THEN 'bad_id'
              WHEN longitude IS NULL OR latitude IS NULL THEN 'bad_coordinates' END AS reason
  FROM hotel_decoded
),
hotel_catalogue AS (
  SELECT id, name, country, city, address, longitude, latitude, geohash FROM hotel_checked
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY partition DESC, "offset" DESC) = 1
)
"""


def with_ctes(*ctes: str) -> str:
    """Join CTE fragments into one WITH clause prefix."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
