"""The jobs' results stated in DuckDB SQL, over the input tables registered as views.

The views are ``bookings``, ``hotel_topic`` and ``weather_topic`` with the columns of the input
folder. The SQL is written independently of the Spark plans -- token lists instead of bounded
splits, ``row_number`` windows instead of struct maxima -- so the test-suite can compare the two.
Queries whose output depends on the run time or is an estimate have no SQL here; their tests
compare against brute-force results instead.
"""

from __future__ import annotations

# A number: optional surrounding white space, optional sign, digits with optional fraction and
# exponent, or NaN or Infinity.
_NUM = r"'^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*$'"


def _is_num(x: str) -> str:
    return f"coalesce(regexp_matches({x}, {_NUM}), false)"


def _num(x: str) -> str:
    return f"CASE WHEN {_is_num(x)} THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


def _is_id(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL, false)"


def _lenient_int(x: str, t: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)(?:\\.[0-9]*)?\\s*$', 1) AS {t})"


_DATE_RE = r"'^[ \t]*([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})(?:[^0-9]|$)'"


def _lenient_date(x: str) -> str:
    y = f"TRY_CAST(regexp_extract({x}, {_DATE_RE}, 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({x}, {_DATE_RE}, 2) AS INTEGER)"
    d = f"TRY_CAST(regexp_extract({x}, {_DATE_RE}, 3) AS INTEGER)"
    return (
        f"CASE WHEN coalesce(regexp_matches({x}, {_DATE_RE}), false) AND {y} >= 1 "
        f"THEN CAST(make_date({y}, 1, 1) + to_months({m} - 1) + to_days({d} - 1) AS DATE) END"
    )


def _stay_type(ci: str, co: str) -> str:
    n = f"({_lenient_date(co)} - {_lenient_date(ci)})"
    return (
        f"CASE WHEN {n} IS NULL THEN 0 WHEN {n} < 2 THEN 1 WHEN {n} <= 7 THEN 2 "
        f"WHEN {n} <= 14 THEN 3 WHEN {n} <= 30 THEN 4 ELSE 0 END"
    )


def _warm(x: str) -> str:
    return f"coalesce({x} > 0 AND NOT isnan({x}), false)"


_LABEL = (
    "CASE {t} WHEN 0 THEN 'ERRONEOUS_DATA' WHEN 1 THEN 'SHORT_STAY' WHEN 2 THEN 'STANDARD_STAY' "
    "WHEN 3 THEN 'STANDARD_EXTENDED_STAY' WHEN 4 THEN 'LONG_STAY' END"
)

# Hotel messages with their hotel line split into all comma tokens.
_HOTEL_TOKENS = f"""
hotel_lines AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN len(string_split(decode(value), chr(10))) >= 3
              THEN string_split(decode(value), chr(10))[2] END AS line
  FROM hotel_topic),
hotel_tokens AS (
  SELECT *, string_split(line, ',') AS t FROM hotel_lines),
hotel_flags AS (
  SELECT *,
         len(t) >= 8 AND line <> '' AS has_fields,
         len(t) >= 8 AND {_is_num('t[6]')} AND {_is_num('t[7]')} AS in_place,
         len(t) >= 8 AND {_is_num('t[-3]')} AND {_is_num('t[-2]')} AS right_ok
  FROM hotel_tokens),
parsed_hotels AS (
  SELECT "partition", "offset", "timestamp",
         coalesce(has_fields AND {_is_id('t[1]')} AND (in_place OR right_ok), false) AS ok,
         TRY_CAST(t[1] AS BIGINT) AS hotel_id, t[2] AS name, t[3] AS country, t[4] AS city,
         CASE WHEN in_place THEN t[5] ELSE t[5] || t[-4] END AS address,
         CASE WHEN in_place THEN {_num('t[6]')} ELSE {_num('t[-3]')} END AS longitude,
         CASE WHEN in_place THEN {_num('t[7]')} ELSE {_num('t[-2]')} END AS latitude,
         CASE WHEN in_place THEN array_to_string(t[8:], ',') ELSE t[-1] END AS "geoHash",
         NOT in_place AS repaired,
         CAST(len(t) - 8 AS INTEGER) AS extra_commas
  FROM hotel_flags),
latest_hotels AS (
  SELECT hotel_id, name, country, city, address, longitude, latitude, "geoHash",
         "partition", "offset"
  FROM parsed_hotels WHERE ok
  QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY "partition" DESC, "offset" DESC) = 1)
"""

_WEATHER = f"""
weather_tokens AS (
  SELECT "partition", "offset", "timestamp", string_split(decode(value), ',') AS t
  FROM weather_topic),
parsed_weather AS (
  SELECT "partition", "offset", "timestamp",
         coalesce(len(t) >= 3 AND {_is_id('t[1]')} AND {_is_num("array_to_string(t[3:], ',')")}, false) AS ok,
         TRY_CAST(t[1] AS BIGINT) AS hotel_id, t[2] AS wthr_date,
         {_num("array_to_string(t[3:], ',')")} AS avg_tmp
  FROM weather_tokens),
latest_weather AS (
  SELECT hotel_id, wthr_date, avg_tmp, "partition", "offset"
  FROM parsed_weather WHERE ok
  QUALIFY row_number() OVER (PARTITION BY hotel_id, wthr_date
                             ORDER BY "partition" DESC, "offset" DESC) = 1)
"""

_BOOKINGS = f"""
typed_bookings AS (
  SELECT {_lenient_int('id', 'BIGINT')} AS id,
         {_lenient_int('hotel_id', 'BIGINT')} AS hotel_id,
         srch_ci, srch_co,
         {_lenient_int('srch_children_cnt', 'INTEGER')} AS srch_children_cnt,
         year, user_id, srch_rm_cnt, id AS id_text
  FROM bookings),
good_bookings AS (
  SELECT * FROM typed_bookings
  WHERE id IS NOT NULL AND hotel_id IS NOT NULL AND srch_children_cnt IS NOT NULL)
"""


def _marked(year: int) -> str:
    return f"""
marked AS (
  SELECT b.id, b.hotel_id, b.srch_ci AS "checkIn", b.srch_co AS "checkOut", w.avg_tmp,
         {_stay_type('b.srch_ci', 'b.srch_co')} AS stay_type, b.srch_children_cnt AS cnt_child
  FROM good_bookings b JOIN latest_weather w
    ON w.hotel_id = b.hotel_id AND w.wthr_date = b.srch_ci
  WHERE b.year = {year} AND {_warm('w.avg_tmp')})
"""


_COUNTS = """
  count(*) AS all_cnt,
  count(*) FILTER (WHERE cnt_child > 0) AS child_cnt,
  count(*) FILTER (WHERE stay_type = 1) AS short_stay_cnt,
  count(*) FILTER (WHERE stay_type = 0) AS erroneous_stay_cnt,
  count(*) FILTER (WHERE stay_type = 2) AS stand_stay_cnt,
  count(*) FILTER (WHERE stay_type = 3) AS stand_extended_stay_cnt,
  count(*) FILTER (WHERE stay_type = 4) AS long_stay_cnt
"""

_MOST_POPULAR = """
  CASE greatest(short_stay_cnt, erroneous_stay_cnt, stand_stay_cnt, stand_extended_stay_cnt,
                long_stay_cnt)
    WHEN short_stay_cnt THEN 'SHORT_STAY'
    WHEN erroneous_stay_cnt THEN 'ERRONEOUS_DATA'
    WHEN stand_stay_cnt THEN 'STANDARD_STAY'
    WHEN stand_extended_stay_cnt THEN 'STANDARD_EXTENDED_STAY'
    ELSE 'LONG_STAY' END
"""

_ALL = f"WITH {_HOTEL_TOKENS.strip()},\n{_WEATHER.strip()},\n{_BOOKINGS.strip()}"


def _with_marked(year: int = 2016) -> str:
    return f"{_ALL},\n{_marked(year).strip()},\nhotel_counts AS (SELECT hotel_id, {_COUNTS} FROM marked GROUP BY hotel_id)"


DECODED_PAYLOADS_SQL = """
SELECT topic, "partition", "offset", decode(value) AS text FROM hotel_topic
UNION ALL
SELECT topic, "partition", "offset", decode(value) AS text FROM weather_topic
"""

HOTEL_RECORD_LINES_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT "partition", "offset", line FROM hotel_lines
"""

HOTEL_LINE_FIELDS_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT "partition", "offset",
       CASE WHEN len(t) >= 8 THEN list_append(t[1:7], array_to_string(t[8:], ',')) END AS fields
FROM hotel_tokens
"""

PARSED_HOTELS_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT "partition", "offset",
       CASE WHEN ok THEN hotel_id END AS hotel_id, CASE WHEN ok THEN name END AS name,
       CASE WHEN ok THEN country END AS country, CASE WHEN ok THEN city END AS city,
       CASE WHEN ok THEN address END AS address, CASE WHEN ok THEN longitude END AS longitude,
       CASE WHEN ok THEN latitude END AS latitude, CASE WHEN ok THEN "geoHash" END AS "geoHash",
       CASE WHEN ok THEN repaired END AS repaired,
       CASE WHEN ok THEN extra_commas END AS extra_commas,
       NOT ok AS rejected
FROM parsed_hotels
"""

REPAIRED_HOTELS_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT "partition", "offset", TRY_CAST(t[1] AS BIGINT) AS hotel_id, t[2] AS name,
       t[3] AS country, t[4] AS city, t[5] || t[-4] AS address,
       CASE WHEN right_ok THEN {_num('t[-3]')} END AS longitude,
       CASE WHEN right_ok THEN {_num('t[-2]')} END AS latitude,
       t[-1] AS "geoHash", right_ok AS ok
FROM hotel_flags
WHERE len(t) >= 8 AND {_is_id('t[1]')} AND NOT in_place
"""

PARSED_WEATHER_SQL = f"""
WITH {_WEATHER.strip()}
SELECT "partition", "offset",
       CASE WHEN ok THEN hotel_id END AS hotel_id,
       CASE WHEN ok THEN wthr_date END AS wthr_date,
       CASE WHEN ok THEN avg_tmp END AS avg_tmp,
       NOT ok AS rejected
FROM parsed_weather
"""

TYPED_BOOKINGS_SQL = f"""
WITH {_BOOKINGS.strip()}
SELECT id, hotel_id, srch_ci, srch_co, srch_children_cnt, year,
       id IS NULL OR hotel_id IS NULL OR srch_children_cnt IS NULL AS rejected
FROM typed_bookings
"""

STAY_NIGHTS_SQL = f"""
SELECT id, srch_ci, srch_co,
       CAST({_lenient_date('srch_co')} - {_lenient_date('srch_ci')} AS INTEGER) AS nights
FROM bookings
"""

STAY_CLASSES_SQL = f"""
SELECT id, srch_ci, srch_co, {_stay_type('srch_ci', 'srch_co')} AS stay_type,
       {_LABEL.format(t=_stay_type('srch_ci', 'srch_co'))} AS label
FROM bookings
"""

TOPIC_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM hotel_topic
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM weather_topic
"""

LATEST_HOTELS_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT hotel_id, name, country, city, address, longitude, latitude, "geoHash" FROM latest_hotels
"""

LATEST_WEATHER_SQL = f"""
WITH {_WEATHER.strip()}
SELECT hotel_id, wthr_date, avg_tmp FROM latest_weather
"""

WARM_HOTEL_DAYS_SQL = f"""
WITH {_WEATHER.strip()}
SELECT hotel_id, wthr_date, avg_tmp FROM latest_weather WHERE {_warm('avg_tmp')}
"""

HOTEL_WEATHER_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}, {_WEATHER.strip()}
SELECT w.hotel_id, w.wthr_date, w.avg_tmp, {_warm('w.avg_tmp')} AS warm,
       h.name, h.country, h.city, h.longitude, h.latitude, h."geoHash"
FROM latest_weather w LEFT JOIN latest_hotels h ON h.hotel_id = w.hotel_id
"""

CHECKIN_WEATHER_SQL = f"""
{_ALL}
SELECT b.id, b.hotel_id, b.srch_ci, b.srch_co, b.srch_children_cnt, w.avg_tmp
FROM good_bookings b JOIN latest_weather w ON w.hotel_id = b.hotel_id AND w.wthr_date = b.srch_ci
WHERE b.year = 2016
"""

MARKED_STAYS_SQL = f"""
{_ALL},
{_marked(2016).strip()}
SELECT * FROM marked
"""

BOOKING_HOTEL_NAMES_SQL = f"""
{_ALL}
SELECT b.id, b.hotel_id, h.name AS hotel_name
FROM good_bookings b LEFT JOIN latest_hotels h ON h.hotel_id = b.hotel_id
"""

DISTINCT_MARKED_HOTELS_SQL = f"""
{_with_marked()}
SELECT hotel_id FROM hotel_counts
"""

STAY_COUNTS_SQL = f"""
{_with_marked()}
SELECT hotel_id, all_cnt, child_cnt FROM hotel_counts
"""

STAY_TYPE_COUNTS_SQL = f"""
{_with_marked()}
SELECT hotel_id, short_stay_cnt, erroneous_stay_cnt, stand_stay_cnt, stand_extended_stay_cnt,
       long_stay_cnt
FROM hotel_counts
"""

MOST_POPULAR_STAY_SQL = f"""
{_with_marked()}
SELECT hotel_id, {_MOST_POPULAR} AS most_popular FROM hotel_counts
"""


def hotel_stay_report_sql(run_timestamp_text: str, year: int = 2016) -> str:
    """The hotel stay report with a fixed run time stamp text."""
    return f"""
{_with_marked(year)}
SELECT '{run_timestamp_text}' AS "timestamp", c.hotel_id, h.name AS hotel_name,
       all_cnt, child_cnt, short_stay_cnt, erroneous_stay_cnt, stand_stay_cnt,
       stand_extended_stay_cnt, long_stay_cnt, {_MOST_POPULAR} AS most_popular
FROM hotel_counts c LEFT JOIN latest_hotels h ON h.hotel_id = c.hotel_id
"""


TOP_HOTELS_SQL = f"""
{_with_marked()}
SELECT CAST(row_number() OVER (ORDER BY all_cnt DESC, c.hotel_id) AS INTEGER) AS rank,
       c.hotel_id, h.name AS hotel_name, all_cnt
FROM hotel_counts c LEFT JOIN latest_hotels h ON h.hotel_id = c.hotel_id
ORDER BY all_cnt DESC, c.hotel_id
LIMIT 10
"""

COUNTRY_STAY_REPORT_SQL = f"""
{_with_marked()}
SELECT h.country, count(*) AS hotels, sum(all_cnt)::BIGINT AS all_cnt,
       sum(child_cnt)::BIGINT AS child_cnt, sum(short_stay_cnt)::BIGINT AS short_stay_cnt,
       sum(erroneous_stay_cnt)::BIGINT AS erroneous_stay_cnt,
       sum(stand_stay_cnt)::BIGINT AS stand_stay_cnt,
       sum(stand_extended_stay_cnt)::BIGINT AS stand_extended_stay_cnt,
       sum(long_stay_cnt)::BIGINT AS long_stay_cnt
FROM hotel_counts c LEFT JOIN latest_hotels h ON h.hotel_id = c.hotel_id
GROUP BY h.country
"""

MONTHLY_STAY_REPORT_SQL = f"""
{_ALL},
{_marked(2016).strip()},
monthly AS (
  SELECT hotel_id, strftime({_lenient_date('"checkIn"')}, '%Y-%m') AS month, {_COUNTS}
  FROM marked GROUP BY ALL)
SELECT m.hotel_id, m.month, h.name AS hotel_name, all_cnt, child_cnt, short_stay_cnt,
       erroneous_stay_cnt, stand_stay_cnt, stand_extended_stay_cnt, long_stay_cnt,
       {_MOST_POPULAR} AS most_popular
FROM monthly m LEFT JOIN latest_hotels h ON h.hotel_id = m.hotel_id
"""

STAY_CLASS_TOTALS_SQL = f"""
{_ALL},
classed AS (SELECT year, {_stay_type('srch_ci', 'srch_co')} AS stay_type, srch_children_cnt
            FROM good_bookings)
SELECT year, stay_type, {_LABEL.format(t='stay_type')} AS label, count(*) AS stays,
       count(*) FILTER (WHERE srch_children_cnt > 0) AS child_stays
FROM classed GROUP BY year, stay_type
"""

LOAD_STATS_SQL = f"""
{_with_marked()}
SELECT 'booking_rows' AS metric, (SELECT count(*) FROM typed_bookings WHERE year = 2016) AS value
UNION ALL SELECT 'bookings_rejected', (SELECT count(*) FROM typed_bookings WHERE year = 2016
  AND (id IS NULL OR hotel_id IS NULL OR srch_children_cnt IS NULL))
UNION ALL SELECT 'hotel_messages', (SELECT count(*) FROM hotel_topic)
UNION ALL SELECT 'hotel_messages_rejected', (SELECT count(*) FROM parsed_hotels WHERE NOT ok)
UNION ALL SELECT 'hotels', (SELECT count(*) FROM latest_hotels)
UNION ALL SELECT 'weather_messages', (SELECT count(*) FROM weather_topic)
UNION ALL SELECT 'weather_messages_rejected', (SELECT count(*) FROM parsed_weather WHERE NOT ok)
UNION ALL SELECT 'weather_hotels', (SELECT count(DISTINCT hotel_id) FROM latest_weather)
UNION ALL SELECT 'weather_hotel_days', (SELECT count(*) FROM latest_weather)
UNION ALL SELECT 'marked_stays', (SELECT count(*) FROM marked)
UNION ALL SELECT 'report_hotels', (SELECT count(*) FROM hotel_counts)
"""

DUPLICATE_BOOKING_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT bookings) AS variants
FROM bookings GROUP BY id HAVING count(*) > 1
"""

BOOKING_DATE_FORMS_SQL = f"""
WITH forms AS (
  SELECT f.field, f.v FROM bookings,
       LATERAL (VALUES ('srch_ci', srch_ci), ('srch_co', srch_co)) AS f(field, v))
SELECT field,
       CASE WHEN v IS NULL THEN 'null'
            WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND TRY_CAST(v AS DATE) IS NOT NULL
                 AND strftime(TRY_CAST(v AS DATE), '%Y-%m-%d') = v THEN 'canonical'
            WHEN {_lenient_date('v')} IS NOT NULL THEN 'lenient'
            ELSE 'unreadable' END AS form,
       count(*) AS rows
FROM forms GROUP BY ALL
"""

UNKNOWN_HOTEL_BOOKINGS_SQL = f"""
{_ALL}
SELECT hotel_id, count(*) AS bookings, min(year) AS first_year, max(year) AS last_year
FROM good_bookings b
WHERE NOT EXISTS (SELECT 1 FROM latest_hotels h WHERE h.hotel_id = b.hotel_id)
GROUP BY hotel_id
"""

WEATHER_MATCH_AUDIT_SQL = f"""
{_ALL}
SELECT b.hotel_id, count(*) AS bookings, count(w.hotel_id) AS matched,
       count(*) FILTER (WHERE {_warm('w.avg_tmp')}) AS warm,
       count(*) - count(w.hotel_id) AS unmatched
FROM good_bookings b LEFT JOIN latest_weather w
  ON w.hotel_id = b.hotel_id AND w.wthr_date = b.srch_ci
WHERE b.year = 2016
GROUP BY b.hotel_id
"""

WEATHER_COVERAGE_SQL = f"""
WITH {_WEATHER.strip()}
SELECT hotel_id, count(*) AS days, count(*) FILTER (WHERE {_warm('avg_tmp')}) AS warm_days,
       min({_lenient_date('wthr_date')}) AS first_day, max({_lenient_date('wthr_date')}) AS last_day
FROM latest_weather GROUP BY hotel_id
"""

LATE_WEATHER_READINGS_SQL = f"""
WITH {_WEATHER.strip()},
lags AS (
  SELECT "partition", "offset", hotel_id, wthr_date, "timestamp",
         CAST(CAST(timezone('UTC', "timestamp") AS DATE) - {_lenient_date('wthr_date')} AS INTEGER) AS lag_days
  FROM parsed_weather WHERE ok)
SELECT * FROM lags WHERE lag_days > 2
"""

WEATHER_READING_CONFLICTS_SQL = f"""
WITH {_WEATHER.strip()},
ordered AS (
  SELECT hotel_id, wthr_date, avg_tmp,
         row_number() OVER (PARTITION BY hotel_id, wthr_date ORDER BY "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY hotel_id, wthr_date) AS readings,
         row_number() OVER (PARTITION BY hotel_id, wthr_date
                            ORDER BY "partition" DESC, "offset" DESC) AS rn_desc
  FROM parsed_weather WHERE ok),
grouped AS (
  SELECT hotel_id, wthr_date, any_value(readings) AS readings,
         count(DISTINCT CASE WHEN isnan(avg_tmp) THEN 'nan' ELSE CAST(avg_tmp + 0.0 AS VARCHAR) END) AS kinds,
         max(avg_tmp) FILTER (WHERE rn = 1) AS first_tmp,
         max(avg_tmp) FILTER (WHERE rn_desc = 1) AS last_tmp
  FROM ordered GROUP BY hotel_id, wthr_date)
SELECT hotel_id, wthr_date, readings, first_tmp, last_tmp,
       {_warm('first_tmp')} <> {_warm('last_tmp')} AS warm_changed
FROM grouped WHERE kinds > 1
"""

HOTEL_PARTITION_CONFLICTS_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT hotel_id, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS messages,
       max("partition") AS winner_partition
FROM parsed_hotels WHERE ok GROUP BY hotel_id HAVING count(DISTINCT "partition") > 1
"""

HOTEL_VERSION_HISTORY_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT hotel_id,
       CAST(row_number() OVER w AS INTEGER) AS version, "partition", "offset", name, country, city,
       address, longitude, latitude, "geoHash", "timestamp" AS valid_from,
       lead("timestamp") OVER w AS valid_to,
       lead("offset") OVER w IS NULL AS is_current
FROM parsed_hotels WHERE ok
WINDOW w AS (PARTITION BY hotel_id ORDER BY "partition", "offset")
"""

HOTEL_ATTRIBUTE_CHANGES_SQL = f"""
WITH {_HOTEL_TOKENS.strip()},
versions AS (
  SELECT *, row_number() OVER w AS version,
         lag(name) OVER w AS p_name, lag(country) OVER w AS p_country, lag(city) OVER w AS p_city,
         lag(address) OVER w AS p_address, lag(longitude) OVER w AS p_longitude,
         lag(latitude) OVER w AS p_latitude, lag("geoHash") OVER w AS p_geohash
  FROM parsed_hotels WHERE ok
  WINDOW w AS (PARTITION BY hotel_id ORDER BY "partition", "offset"))
SELECT hotel_id, CAST(version AS INTEGER) AS version,
       list_filter([
         CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
         CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END,
         CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
         CASE WHEN address IS DISTINCT FROM p_address THEN 'address' END,
         CASE WHEN longitude IS DISTINCT FROM p_longitude THEN 'longitude' END,
         CASE WHEN latitude IS DISTINCT FROM p_latitude THEN 'latitude' END,
         CASE WHEN "geoHash" IS DISTINCT FROM p_geohash THEN 'geoHash' END], lambda x: x IS NOT NULL)
       AS changed
FROM versions WHERE version > 1
"""

# Rejected rows per source, whatever the wording of the reason.
REJECTED_ROWS_PER_SOURCE_SQL = f"""
{_ALL}
SELECT 'hotel_topic' AS source, count(*) AS rows FROM parsed_hotels WHERE NOT ok
UNION ALL
SELECT 'weather_topic', count(*) FROM parsed_weather WHERE NOT ok
UNION ALL
SELECT 'bookings', count(*) FROM typed_bookings
WHERE id IS NULL OR hotel_id IS NULL OR srch_children_cnt IS NULL
"""

# The latest row of each key with its position, as the merge and stream jobs keep it.
LATEST_HOTELS_WITH_POSITION_SQL = f"""
WITH {_HOTEL_TOKENS.strip()}
SELECT * FROM latest_hotels
"""

LATEST_WEATHER_WITH_POSITION_SQL = f"""
WITH {_WEATHER.strip()}
SELECT * FROM latest_weather
"""

# Distinct user_id texts per hotel, exactly; the estimate is checked against it.
EXACT_DISTINCT_GUESTS_SQL = f"""
{_ALL}
SELECT hotel_id, count(*) AS bookings, count(DISTINCT user_id) AS guests
FROM good_bookings GROUP BY hotel_id
"""

# Every hotel's ascending list of readable nights; the quantile estimates are checked against it.
STAY_NIGHTS_PER_HOTEL_SQL = f"""
{_ALL}
SELECT hotel_id, list_sort(list(n)) AS nights FROM (
  SELECT hotel_id, CAST({_lenient_date('srch_co')} - {_lenient_date('srch_ci')} AS INTEGER) AS n
  FROM good_bookings) WHERE n IS NOT NULL GROUP BY hotel_id
"""

# Warm hotel-days per week, counting only readings that arrived within seven days of their day.
ON_TIME_WEEKLY_WARM_DAYS_SQL = f"""
WITH {_WEATHER.strip()},
on_time AS (
  SELECT hotel_id, wthr_date, avg_tmp, "partition", "offset" FROM parsed_weather
  WHERE ok AND CAST(timezone('UTC', "timestamp") AS DATE) - {_lenient_date('wthr_date')} <= 7
  QUALIFY row_number() OVER (PARTITION BY hotel_id, wthr_date
                             ORDER BY "partition" DESC, "offset" DESC) = 1)
SELECT CAST(date_trunc('week', {_lenient_date('wthr_date')}) AS DATE) AS week_start,
       count(*) AS hotel_days, count(*) FILTER (WHERE {_warm('avg_tmp')}) AS warm_hotel_days
FROM on_time GROUP BY 1
"""

# Weather messages per UTC arrival day, with rejected ones and accepted ones over two days late.
WEATHER_ARRIVALS_PER_DAY_SQL = f"""
WITH {_WEATHER.strip()}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day, count(*) AS messages,
       count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE ok AND CAST(timezone('UTC', "timestamp") AS DATE)
                                     - {_lenient_date('wthr_date')} > 2) AS late
FROM parsed_weather GROUP BY 1
"""

# Accepted bookings of 1 to 30 nights with their days as dates.
_DATED_STAYS = f"""
dated_stays AS (
  SELECT *, {_lenient_date('srch_ci')} AS check_in, {_lenient_date('srch_co')} AS check_out,
         {_lenient_date('srch_co')} - {_lenient_date('srch_ci')} AS nights
  FROM good_bookings
  WHERE {_lenient_date('srch_co')} - {_lenient_date('srch_ci')} BETWEEN 1 AND 30)
"""

MERGED_STAYS_SQL = f"""
WITH {_BOOKINGS.strip()},
{_DATED_STAYS.strip()},
flagged AS (
  SELECT *, coalesce(check_in > max(check_out) OVER (
           PARTITION BY hotel_id, user_id ORDER BY check_in, check_out, id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS starts
  FROM dated_stays WHERE user_id IS NOT NULL),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY hotel_id, user_id ORDER BY check_in, check_out, id
                                   ROWS UNBOUNDED PRECEDING) AS stay
  FROM flagged),
joined AS (
  SELECT hotel_id, user_id, min(check_in) AS check_in, max(check_out) AS check_out, count(*) AS bookings,
         CAST(max(check_out) - min(check_in) AS INTEGER) AS nights
  FROM numbered GROUP BY hotel_id, user_id, stay),
classed AS (
  SELECT *, CASE WHEN nights < 2 THEN 1 WHEN nights <= 7 THEN 2 WHEN nights <= 14 THEN 3
                 WHEN nights <= 30 THEN 4 ELSE 0 END AS stay_type
  FROM joined)
SELECT *, {_LABEL.format(t='stay_type')} AS label FROM classed
"""

NIGHTLY_OCCUPANCY_SQL = f"""
WITH {_BOOKINGS.strip()},
{_DATED_STAYS.strip()},
spread AS (
  SELECT hotel_id, check_in, {_lenient_int('srch_rm_cnt', 'INTEGER')} AS rooms,
         unnest(range(0, nights::BIGINT)) AS later
  FROM dated_stays)
SELECT hotel_id, CAST(check_in + later::INTEGER AS DATE) AS night, count(*) AS stays,
       count(*) FILTER (WHERE later = 0) AS arrivals, CAST(coalesce(sum(rooms), 0) AS BIGINT) AS rooms
FROM spread GROUP BY 1, 2
"""

WEATHER_OVER_STAYS_SQL = f"""
WITH {_BOOKINGS.strip()},
{_DATED_STAYS.strip()},
{_WEATHER.strip()},
dated_readings AS (
  SELECT hotel_id, {_lenient_date('wthr_date')} AS day, avg_tmp
  FROM parsed_weather WHERE ok AND {_lenient_date('wthr_date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_id, {_lenient_date('wthr_date')}
                             ORDER BY "partition" DESC, "offset" DESC) = 1),
stays AS (SELECT row_number() OVER () AS n, * FROM dated_stays WHERE year = 2016)
SELECT any_value(s.id) AS id, any_value(s.hotel_id) AS hotel_id, any_value(s.srch_ci) AS srch_ci,
       any_value(s.srch_co) AS srch_co, any_value({_stay_type('s.srch_ci', 's.srch_co')}) AS stay_type,
       CAST(count(r.day) AS INTEGER) AS days_read,
       CAST(count(*) FILTER (WHERE r.avg_tmp > 0) AS INTEGER) AS warm_days, round(avg(r.avg_tmp), 9) AS avg_tmp,
       max(r.avg_tmp) FILTER (WHERE r.day = s.check_out) - max(r.avg_tmp) FILTER (WHERE r.day = s.check_in) AS trend
FROM stays s LEFT JOIN dated_readings r
  ON r.hotel_id = s.hotel_id AND r.day BETWEEN s.check_in AND s.check_out AND isfinite(r.avg_tmp)
GROUP BY s.n
"""

# Gap by gap, the hotels that share each number of leading geohash characters.
ESTIMATED_CHECKIN_WEATHER_SQL = f"""
{_with_marked()},
readings AS (SELECT * FROM latest_weather WHERE isfinite(avg_tmp)),
placed AS (SELECT r.*, h."geoHash" FROM readings r JOIN latest_hotels h USING (hotel_id)),
gaps AS (
  SELECT b.hotel_id, b.srch_ci, count(*) AS bookings FROM good_bookings b
  WHERE b.year = 2016 AND b.srch_ci IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM readings r WHERE r.hotel_id = b.hotel_id AND r.wthr_date = b.srch_ci)
  GROUP BY 1, 2),
found AS (
  SELECT g.hotel_id, g.srch_ci, k.n, count(*) AS hotels, round(avg(p.avg_tmp), 9) AS avg_tmp
  FROM gaps g JOIN latest_hotels h USING (hotel_id) CROSS JOIN range(2, 6) k(n)
  JOIN placed p ON p.wthr_date = g.srch_ci AND left(p."geoHash", k.n) = left(h."geoHash", k.n)
                AND length(p."geoHash") >= k.n AND length(h."geoHash") >= k.n
  GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY g.hotel_id, g.srch_ci ORDER BY k.n DESC) = 1)
SELECT g.hotel_id, g.srch_ci, g.bookings, CAST(f.n AS INTEGER) AS shared_chars,
       coalesce(f.hotels, 0) AS hotels, f.avg_tmp
FROM gaps g LEFT JOIN found f USING (hotel_id, srch_ci)
"""

# Per query name, the SQL that states its result.
QUERY_SQL = {
    "decode_payload": DECODED_PAYLOADS_SQL,
    "extract_record_line": HOTEL_RECORD_LINES_SQL,
    "split_fields": HOTEL_LINE_FIELDS_SQL,
    "parse_hotels": PARSED_HOTELS_SQL,
    "repair_hotels": REPAIRED_HOTELS_SQL,
    "parse_weather": PARSED_WEATHER_SQL,
    "cast_bookings": TYPED_BOOKINGS_SQL,
    "stay_length": STAY_NIGHTS_SQL,
    "classify_stays": STAY_CLASSES_SQL,
    "scan_topic": TOPIC_MESSAGES_SQL,
    "latest_hotels": LATEST_HOTELS_SQL,
    "latest_weather": LATEST_WEATHER_SQL,
    "filter_warm_checkins": WARM_HOTEL_DAYS_SQL,
    "hotel_weather_join": HOTEL_WEATHER_SQL,
    "join_checkin_weather": CHECKIN_WEATHER_SQL,
    "mark_stays": MARKED_STAYS_SQL,
    "join_hotel_name": BOOKING_HOTEL_NAMES_SQL,
    "distinct_hotels": DISTINCT_MARKED_HOTELS_SQL,
    "count_stays": STAY_COUNTS_SQL,
    "count_stay_types": STAY_TYPE_COUNTS_SQL,
    "most_popular_stay": MOST_POPULAR_STAY_SQL,
    "top_hotels_by_stays": TOP_HOTELS_SQL,
    "country_stay_report": COUNTRY_STAY_REPORT_SQL,
    "monthly_stay_report": MONTHLY_STAY_REPORT_SQL,
    "stay_class_totals": STAY_CLASS_TOTALS_SQL,
    "load_stats": LOAD_STATS_SQL,
    "duplicate_booking_ids": DUPLICATE_BOOKING_IDS_SQL,
    "booking_date_quality": BOOKING_DATE_FORMS_SQL,
    "unknown_hotel_bookings": UNKNOWN_HOTEL_BOOKINGS_SQL,
    "weather_match_audit": WEATHER_MATCH_AUDIT_SQL,
    "weather_coverage": WEATHER_COVERAGE_SQL,
    "weather_late_readings": LATE_WEATHER_READINGS_SQL,
    "weather_reading_conflicts": WEATHER_READING_CONFLICTS_SQL,
    "hotel_partition_conflicts": HOTEL_PARTITION_CONFLICTS_SQL,
    "hotel_version_history": HOTEL_VERSION_HISTORY_SQL,
    "hotel_attribute_changes": HOTEL_ATTRIBUTE_CHANGES_SQL,
    "merge_split_stays": MERGED_STAYS_SQL,
    "hotel_occupancy_daily": NIGHTLY_OCCUPANCY_SQL,
    "stay_weather_trend": WEATHER_OVER_STAYS_SQL,
    "fill_missing_weather": ESTIMATED_CHECKIN_WEATHER_SQL,
}
