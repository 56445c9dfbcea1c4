"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is one self-contained query over views named bookings,
countries and hotels. The silver rows are derived independently of the Spark
code, and rounding is done on exact integers, so the tests can compare the
Spark results with these queries value for value.
"""

from __future__ import annotations

from innsight.schemas import BOOKINGS_COLUMNS

_TEXT = {n for n, t in BOOKINGS_COLUMNS if t == "string"}


def _trimmed(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return ", ".join(f"trim({p}{n}, ' ') AS {n}" if n in _TEXT else f"{p}{n}" for n, _ in BOOKINGS_COLUMNS)


def _date(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN ({y}) BETWEEN 1000 AND 9999 THEN "
        f"try_cast(printf('%04d-%02d-%02d', ({y}), ({m}), ({d})) AS DATE) END"
    )


def _status_date(s: str) -> str:
    ymd, dmy2, dmy4 = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

    def g(p: str, i: int) -> str:
        return f"try_cast(regexp_extract({s}, '{p}', {i}) AS INTEGER)"

    return (
        f"CASE WHEN regexp_matches({s}, '{ymd}') THEN {_date(g(ymd, 1), g(ymd, 2), g(ymd, 3))} "
        f"WHEN regexp_matches({s}, '{dmy2}') THEN {_date('2000 + ' + g(dmy2, 3), g(dmy2, 2), g(dmy2, 1))} "
        f"WHEN regexp_matches({s}, '{dmy4}') THEN {_date(g(dmy4, 3), g(dmy4, 2), g(dmy4, 1))} END"
    )


_MONTH = (
    "CASE arrival_date_month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 "
    "WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 "
    "WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END"
)

_TYPED_COLS = ", ".join(
    "CAST(trunc(children) AS INTEGER) AS children"
    if n == "children"
    else f"{_status_date('reservation_status_date')} AS reservation_status_date"
    if n == "reservation_status_date"
    else n
    for n, _ in BOOKINGS_COLUMNS
)
_FILLED_COLS = ", ".join(
    "coalesce(children, 0) AS children" if n == "children" else "coalesce(country, 'UNK') AS country" if n == "country" else n
    for n, _ in BOOKINGS_COLUMNS
)
_BOOKING_NAMES = ", ".join(n for n, _ in BOOKINGS_COLUMNS)

# Bronze, typed and filled reservations as CTEs.
FILLED_CTE = f"""
bronze AS (SELECT {_trimmed()} FROM bookings),
typed AS (SELECT {_TYPED_COLS} FROM bronze),
filled AS (SELECT {_FILLED_COLS} FROM typed)
"""

_REASON = (
    "CASE WHEN NOT coalesce(adults + children + babies > 0, false) THEN 'no_guests' "
    "WHEN NOT coalesce(adr >= 0, false) THEN 'negative_adr' END"
)

SILVER_CTE = (
    FILLED_CTE
    + f""",
kept AS (SELECT * FROM filled WHERE {_REASON} IS NULL),
derived AS (
  SELECT *, {_MONTH} AS arrival_date_month_num FROM kept
),
derived2 AS (
  SELECT *,
    {_date('arrival_date_year', 'arrival_date_month_num', 'arrival_date_day_of_month')} AS arrival_date,
    CAST(stays_in_weekend_nights + stays_in_week_nights AS INTEGER) AS total_nights,
    CAST(adults + children + babies AS INTEGER) AS total_guests,
    CASE WHEN children > 0 OR babies > 0 THEN 1 ELSE 0 END AS is_family,
    CASE WHEN stays_in_weekend_nights + stays_in_week_nights > 7 THEN 1 ELSE 0 END AS is_long_stay,
    CASE WHEN is_canceled = 0 THEN adr * (stays_in_weekend_nights + stays_in_week_nights) ELSE 0.0 END AS revenue,
    CASE reservation_status WHEN 'Canceled' THEN 'Canceled' WHEN 'No-Show' THEN 'NoShow'
      WHEN 'Check-Out' THEN 'CheckedOut' ELSE 'Unknown' END AS booking_status
  FROM derived
),
dim_c AS (SELECT trim(country_code, ' ') AS code, trim(country_name, ' ') AS country_name, trim(continent, ' ') AS continent FROM countries),
dim_h AS (SELECT trim(hotel_name, ' ') AS name, trim(city, ' ') AS hotel_city, star_rating AS hotel_star_rating, opened_year AS hotel_opened_year FROM hotels),
silver AS (
  SELECT d.*, c.country_name, c.continent, h.hotel_city, h.hotel_star_rating, h.hotel_opened_year
  FROM derived2 d LEFT JOIN dim_c c ON d.country = c.code LEFT JOIN dim_h h ON d.hotel = h.name
)
"""
)

_SILVER_NAMES = (
    _BOOKING_NAMES
    + ", arrival_date_month_num, arrival_date, total_nights, total_guests, is_family, is_long_stay, revenue,"
    " booking_status, country_name, continent, hotel_city, hotel_star_rating, hotel_opened_year"
)


def _half_away(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _money_units(expr: str) -> str:
    """Exact sum of amounts, all their digits included, in units of 10^-18."""
    total = f"sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)))"
    rest = f"CAST({total} - trunc({total}) AS DECIMAL(19,18)) * CAST({10**18} AS DECIMAL(19,0))"
    return f"(CAST(trunc({total}) AS HUGEINT) * {10**18} + CAST({rest} AS HUGEINT))"


def money_sum(expr: str, places: int = 2) -> str:
    return f"CAST({_half_away(_money_units(expr), str(10 ** (18 - places)))} AS DOUBLE) / {10**places}"


def money_mean(expr: str, places: int = 2) -> str:
    n = f"count({expr})"
    q = _half_away(_money_units(expr), f"CAST({n} AS HUGEINT) * {10 ** (18 - places)}")
    return f"CASE WHEN {n} > 0 THEN CAST({q} AS DOUBLE) / {10**places} END"


def int_mean(expr: str, places: int = 2) -> str:
    n = f"count({expr})"
    q = _half_away(f"CAST(sum({expr}) AS HUGEINT) * {10**places}", n)
    return f"CASE WHEN {n} > 0 THEN CAST({q} AS DOUBLE) / {10**places} END"


def ratio(num: str, den: str, places: int = 4) -> str:
    q = _half_away(f"CAST({num} AS HUGEINT) * {10**places}", den)
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({q} AS DOUBLE) / {10**places} END"


BOOKINGS_ENRICHED_SQL = f"WITH {SILVER_CTE} SELECT {_SILVER_NAMES} FROM silver"

BRONZE_BOOKINGS_SQL = f"SELECT {_trimmed()} FROM bookings"
TRIM_STRINGS_SQL = BRONZE_BOOKINGS_SQL
BRONZE_COUNTRIES_SQL = "SELECT trim(country_code, ' ') AS country_code, trim(country_name, ' ') AS country_name, trim(continent, ' ') AS continent FROM countries"
BRONZE_HOTELS_SQL = "SELECT trim(hotel_name, ' ') AS hotel_name, trim(city, ' ') AS city, trim(country_code, ' ') AS country_code, star_rating, opened_year FROM hotels"
PARQUET_SCAN_SQL = f"SELECT {_BOOKING_NAMES} FROM bookings"
SLICE_BY_YEAR_SQL = f"SELECT {_trimmed()} FROM bookings WHERE arrival_date_year = 2016"
PARSE_DATES_SQL = f"WITH {FILLED_CTE} SELECT b.reservation_status_date, {_status_date('b.reservation_status_date')} AS status_date FROM bronze b"
FILL_DEFAULTS_SQL = f"WITH {FILLED_CTE} SELECT * FROM filled"
FILTER_INVALID_SQL = f"WITH {FILLED_CTE} SELECT * FROM filled WHERE {_REASON} IS NULL"
FILTER_AUDIT_SQL = f"""WITH {FILLED_CTE}
SELECT count(*) AS rows_in,
  CAST(count(*) FILTER (WHERE {_REASON} = 'no_guests') AS BIGINT) AS no_guests_removed,
  CAST(count(*) FILTER (WHERE {_REASON} = 'negative_adr') AS BIGINT) AS negative_adr_removed,
  CAST(count(*) FILTER (WHERE {_REASON} IS NULL) AS BIGINT) AS rows_kept
FROM filled"""
QUARANTINE_REJECTS_SQL = f"WITH {FILLED_CTE} SELECT *, {_REASON} AS reject_reason FROM filled WHERE {_REASON} IS NOT NULL"

CAST_COLUMNS_SQL = f"WITH {FILLED_CTE} SELECT * FROM typed"
STAY_TOTALS_SQL = f"""WITH {FILLED_CTE}
SELECT stays_in_weekend_nights, stays_in_week_nights, adults, children, babies,
  CAST(stays_in_weekend_nights + stays_in_week_nights AS INTEGER) AS total_nights,
  CAST(adults + children + babies AS INTEGER) AS total_guests
FROM typed"""
BOOKING_FLAGS_SQL = f"""WITH {FILLED_CTE}
SELECT children, babies, stays_in_weekend_nights, stays_in_week_nights,
  CASE WHEN children > 0 OR babies > 0 THEN 1 ELSE 0 END AS is_family,
  CASE WHEN stays_in_weekend_nights + stays_in_week_nights > 7 THEN 1 ELSE 0 END AS is_long_stay
FROM typed"""
BOOKING_REVENUE_SQL = f"""WITH {FILLED_CTE}
SELECT is_canceled, adr, stays_in_weekend_nights, stays_in_week_nights,
  CASE WHEN is_canceled = 0 THEN adr * (stays_in_weekend_nights + stays_in_week_nights) ELSE 0.0 END AS revenue
FROM typed"""
ENRICH_COUNTRIES_SQL = f"""WITH {FILLED_CTE},
dim_c AS (SELECT trim(country_code, ' ') AS code, trim(country_name, ' ') AS country_name, trim(continent, ' ') AS continent FROM countries)
SELECT f.*, c.country_name, c.continent FROM filled f LEFT JOIN dim_c c ON f.country = c.code"""
ENRICH_HOTELS_SQL = f"""WITH {FILLED_CTE},
dim_h AS (SELECT trim(hotel_name, ' ') AS name, trim(city, ' ') AS hotel_city, star_rating AS hotel_star_rating, opened_year AS hotel_opened_year FROM hotels)
SELECT f.*, h.hotel_city, h.hotel_star_rating, h.hotel_opened_year FROM filled f LEFT JOIN dim_h h ON f.hotel = h.name"""
SLICE_BY_HOTEL_SQL = f"""WITH bronze AS (SELECT {_trimmed()} FROM bookings),
busiest AS (SELECT hotel FROM bronze WHERE hotel IS NOT NULL GROUP BY hotel ORDER BY count(*) DESC, hotel LIMIT 1)
SELECT b.* FROM bronze b JOIN busiest USING (hotel)"""

LOOKUP_KEY_GUARD_SQL = """
SELECT 'countries' AS dimension, trim(country_code, ' ') AS key, count(*) AS occurrences
FROM countries WHERE country_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'hotels', trim(hotel_name, ' '), count(*)
FROM hotels WHERE hotel_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

def _revenue_sql(where: str = "") -> str:
    return f"""WITH {SILVER_CTE}
SELECT hotel, arrival_date_year, arrival_date_month_num,
  count(*) AS total_bookings,
  count(*) FILTER (WHERE is_canceled = 0) AS effective_bookings,
  CAST(sum(is_canceled) AS BIGINT) AS cancelled_bookings,
  {money_sum('revenue')} AS total_revenue,
  {money_mean('CASE WHEN is_canceled = 0 THEN adr END')} AS avg_adr,
  CAST(coalesce(sum(CASE WHEN is_canceled = 0 THEN total_nights END), 0) AS BIGINT) AS total_nights_sold,
  {ratio('sum(is_canceled)', 'count(*)')} AS cancellation_rate
FROM silver {where} GROUP BY ALL
ORDER BY hotel NULLS FIRST, arrival_date_year NULLS FIRST, arrival_date_month_num NULLS FIRST"""


REVENUE_BY_HOTEL_MONTH_SQL = _revenue_sql()
REVENUE_BY_HOTEL_MONTH_FOR_YEAR_SQL = _revenue_sql("WHERE arrival_date_year = 2016")

CANCELLATION_BY_SEGMENT_SQL = f"""WITH {SILVER_CTE}
SELECT market_segment, distribution_channel, customer_type,
  count(*) AS total_bookings,
  CAST(sum(is_canceled) AS BIGINT) AS cancelled_bookings,
  {int_mean('lead_time')} AS avg_lead_time,
  {int_mean('total_of_special_requests')} AS avg_special_requests,
  {ratio('sum(is_canceled)', 'count(*)')} AS cancellation_rate
FROM silver GROUP BY ALL
ORDER BY cancellation_rate DESC NULLS LAST, market_segment NULLS FIRST, distribution_channel NULLS FIRST, customer_type NULLS FIRST"""

TOP_COUNTRIES_BY_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT country, country_name, continent,
  count(*) AS effective_bookings,
  {money_sum('revenue')} AS total_revenue,
  {money_mean('revenue')} AS avg_ticket,
  {int_mean('lead_time')} AS avg_lead_time
FROM silver WHERE is_canceled = 0 GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST, country_name NULLS FIRST, continent NULLS FIRST
LIMIT 20"""


def _profile(keys: str) -> str:
    return f"""WITH {SILVER_CTE}
SELECT {keys},
  count(*) AS total_bookings,
  {int_mean('total_nights')} AS avg_total_nights,
  {int_mean('total_guests')} AS avg_total_guests,
  {ratio('count(*) FILTER (WHERE is_long_stay = 1)', 'count(*)')} AS pct_long_stay,
  {ratio('count(*) FILTER (WHERE is_family = 1)', 'count(*)')} AS pct_family
FROM silver GROUP BY ALL"""


GUEST_STAY_PROFILE_BY_HOTEL_SQL = _profile("hotel, customer_type")
GUEST_STAY_PROFILE_BY_CONTINENT_SQL = _profile("continent, is_family")

GROUPED_MEASURES_SQL = f"""WITH {SILVER_CTE}
SELECT distribution_channel, deposit_type, count(*) AS bookings,
  CAST(sum(total_of_special_requests) AS BIGINT) AS total_special_requests,
  {int_mean('lead_time')} AS avg_lead_time
FROM silver GROUP BY ALL"""

CONDITIONAL_MEASURES_SQL = f"""WITH {SILVER_CTE}
SELECT hotel, arrival_date_year,
  count(*) FILTER (WHERE is_canceled = 0) AS effective_bookings,
  CAST(coalesce(sum(CASE WHEN is_canceled = 0 THEN total_nights END), 0) AS BIGINT) AS effective_nights,
  {money_mean('CASE WHEN is_canceled = 0 THEN adr END')} AS effective_avg_adr
FROM silver GROUP BY ALL"""

CANCELLATION_RATE_SQL = f"""WITH {SILVER_CTE}
SELECT customer_type, count(*) AS total_bookings, CAST(sum(is_canceled) AS BIGINT) AS cancelled_bookings,
  {ratio('sum(is_canceled)', 'count(*)')} AS cancellation_rate
FROM silver GROUP BY ALL"""

SAFE_RATIO_SQL = f"""WITH {SILVER_CTE}
SELECT market_segment, CAST(sum(is_repeated_guest) AS BIGINT) AS repeated_guests, count(*) AS total_bookings,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(is_repeated_guest) AS DOUBLE) / count(*) END AS repeated_share
FROM silver GROUP BY ALL"""

TOP_K_SQL = f"""WITH {SILVER_CTE},
per_hotel AS (
  SELECT hotel, count(*) AS effective_bookings, {money_sum('revenue')} AS total_revenue
  FROM silver WHERE is_canceled = 0 GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, hotel NULLS FIRST) AS INTEGER) AS rank,
  hotel, effective_bookings, total_revenue
FROM per_hotel ORDER BY rank LIMIT 10"""

ORDERED_OUTPUT_SQL = f"""WITH {SILVER_CTE},
rev AS (
  SELECT hotel, arrival_date_year, arrival_date_month_num, {money_sum('revenue')} AS total_revenue
  FROM silver GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, hotel NULLS FIRST,
  arrival_date_year NULLS FIRST, arrival_date_month_num NULLS FIRST) AS INTEGER) AS position,
  hotel, arrival_date_year, arrival_date_month_num, total_revenue
FROM rev ORDER BY position"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column, "
    + ratio(
        f"count(*) FILTER (WHERE {n} IS NULL" + (f" OR isnan({n})" if t in ("int", "double") else "") + ")",
        "count(*)",
    )
    + " AS null_ratio FROM bookings"
    for n, t in BOOKINGS_COLUMNS
)

DUPLICATE_DELIVERIES_SQL = """
WITH files AS (
  SELECT file_name, min(received_at) AS received_at, count(*) AS lines,
    string_agg(CAST(line_number AS VARCHAR) || chr(31) || line, chr(30) ORDER BY line_number) AS content
  FROM booking_files GROUP BY file_name
),
ranked AS (
  SELECT *, first_value(file_name) OVER w AS original_file_name, first_value(received_at) OVER w AS original_received_at,
    count(*) OVER (PARTITION BY content) AS copies
  FROM files
  WINDOW w AS (PARTITION BY content ORDER BY received_at, file_name)
)
SELECT file_name, received_at, original_file_name, original_received_at, CAST(lines AS BIGINT) AS lines
FROM ranked WHERE copies > 1 AND file_name <> original_file_name
"""

# Query name -> reference SQL.
BY_QUERY = {
    "bookings_enriched": BOOKINGS_ENRICHED_SQL,
    "bronze_bookings": BRONZE_BOOKINGS_SQL,
    "bronze_countries": BRONZE_COUNTRIES_SQL,
    "bronze_hotels": BRONZE_HOTELS_SQL,
    "trim_strings": TRIM_STRINGS_SQL,
    "parquet_scan": PARQUET_SCAN_SQL,
    "parquet_sink": BRONZE_BOOKINGS_SQL,
    "csv_sink": BRONZE_BOOKINGS_SQL,
    "partitioned_bronze": BRONZE_BOOKINGS_SQL,
    "slice_by_year": SLICE_BY_YEAR_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "filter_invalid": FILTER_INVALID_SQL,
    "filter_audit": FILTER_AUDIT_SQL,
    "quarantine_rejects": QUARANTINE_REJECTS_SQL,
    "lookup_key_guard": LOOKUP_KEY_GUARD_SQL,
    "revenue_by_hotel_month": REVENUE_BY_HOTEL_MONTH_SQL,
    "cancellation_by_segment": CANCELLATION_BY_SEGMENT_SQL,
    "top_countries_by_revenue": TOP_COUNTRIES_BY_REVENUE_SQL,
    "guest_stay_profile_by_hotel": GUEST_STAY_PROFILE_BY_HOTEL_SQL,
    "guest_stay_profile_by_continent": GUEST_STAY_PROFILE_BY_CONTINENT_SQL,
    "grouped_measures": GROUPED_MEASURES_SQL,
    "conditional_measures": CONDITIONAL_MEASURES_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "safe_ratio": SAFE_RATIO_SQL,
    "top_k": TOP_K_SQL,
    "ordered_output": ORDERED_OUTPUT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "partitioned_silver": BOOKINGS_ENRICHED_SQL,
    "cast_columns": CAST_COLUMNS_SQL,
    "stay_totals": STAY_TOTALS_SQL,
    "booking_flags": BOOKING_FLAGS_SQL,
    "booking_revenue": BOOKING_REVENUE_SQL,
    "enrich_countries": ENRICH_COUNTRIES_SQL,
    "enrich_hotels": ENRICH_HOTELS_SQL,
    "slice_by_hotel": SLICE_BY_HOTEL_SQL,
    "revenue_by_hotel_month_for_year": REVENUE_BY_HOTEL_MONTH_FOR_YEAR_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
}
