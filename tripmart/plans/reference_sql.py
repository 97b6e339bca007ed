"""Reference SQL (DuckDB dialect) stating what the warehouse jobs compute.

Each constant is one self-contained query over the input tables registered as
views under their own names (``trips_2024_01``, ``trips_2024_02``,
``trips_2024_03``, ``zone_lookup``). Tests run them in DuckDB and compare with
the Spark jobs. They restate the rules independently of the Spark code:

* averages use an exact integer recipe, since DuckDB averages decimals as
  doubles: for a two-decimal column the rounded mean is
  ``sign(s) * ((2 * |100 s| + n) // (2 n)) / 100`` with ``s`` the exact sum;
* a double is fixed to a decimal through its text, which rounds half away
  from zero as the warehouse does;
* integer results are bigint and decimal results double, as published;
* NaN is recognised through its text: DuckDB may fold ``isnan`` to false on
  Parquet columns whose statistics do not record NaN.
"""

from __future__ import annotations

MISSING_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _raw_select(table: str) -> str:
    return f"""
    SELECT '{table}' AS source_file, CAST(VendorID AS INTEGER) AS VendorID,
           tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
           CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
           CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, airport_fee AS airport_fee
    FROM {table}"""


RAW_TRIPS_CTE = (
    "raw AS ("
    + " UNION ALL ".join(_raw_select(t) for t in ("trips_2024_01", "trips_2024_02", "trips_2024_03"))
    + ")"
)

RAW_COLUMNS = (
    "source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)

DURATION_CTE = (
    "dur AS (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 "
    "AS trip_duration FROM raw)"
)

# Each rule as a predicate that is true exactly when the row passes.
RULE_PREDICATES = {
    "null_keys": "(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)",
    "pickup_window": "COALESCE(tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00', false)",
    "distance_range": "COALESCE(NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) AND trip_distance > 0 AND trip_distance < 200, false)",
    "fare_range": "COALESCE(NOT (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')) AND fare_amount > 0 AND fare_amount < 500, false)",
    "positive_total": "COALESCE(NOT (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AND total_amount > 0, false)",
    "passenger_range": "COALESCE(NOT (CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')) AND passenger_count >= 1 AND passenger_count <= 6, false)",
    "duration_range": "COALESCE(NOT (CAST(trip_duration AS VARCHAR) IN ('nan', '-nan')) AND trip_duration >= 1 AND trip_duration <= 300, false)",
}

REASON_CTE = (
    "flagged AS (SELECT *, CASE "
    + " ".join(f"WHEN NOT {p} THEN '{name}'" for name, p in RULE_PREDICATES.items())
    + " END AS reason FROM dur)"
)

CLEAN_CTE = f"""clean AS (
    SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
           CASE WHEN tip_amount IS NULL OR (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE tip_amount END AS tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, trip_duration
    FROM flagged WHERE reason IS NULL)"""

ZONES_CTE = f"""zones AS (
    SELECT CAST(LocationID AS INTEGER) AS LocationID,
           CASE WHEN Borough IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE Borough END AS Borough,
           CASE WHEN Zone IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE Zone END AS Zone
    FROM zone_lookup)"""

LOCATION_CTE = """loc AS (
    SELECT LocationID AS location_id, COALESCE(Zone, 'Unknown') AS zone,
           COALESCE(Borough, 'Unknown') AS borough, 'New York City' AS city
    FROM zones)"""

DIM_TIME_CTE = """grain AS (
    SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(tpep_pickup_datetime) AS SMALLINT) AS hour
    FROM clean),
dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY pickup_date, hour) AS BIGINT) AS time_id, pickup_date,
           CAST(year(pickup_date) AS SMALLINT) AS year, CAST(quarter(pickup_date) AS SMALLINT) AS quarter,
           CAST(month(pickup_date) AS SMALLINT) AS month, CAST(day(pickup_date) AS SMALLINT) AS day, hour,
           CAST(isodow(pickup_date) AS SMALLINT) AS day_of_week, isodow(pickup_date) IN (6, 7) AS is_weekend
    FROM grain)"""


def _fixed(expr: str, p: int = 10, s: int = 2) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL({p},{s}))"


FACT_CTE = f"""fact AS (
    SELECT t.time_id, c.PULocationID AS pickup_location_id, c.DOLocationID AS dropoff_location_id,
           TRY_CAST(c.payment_type AS SMALLINT) AS payment_id, TRY_CAST(c.VendorID AS SMALLINT) AS service_id,
           {_fixed("c.fare_amount")} AS fare_amount, {_fixed("c.tip_amount")} AS tip_amount,
           {_fixed("c.total_amount")} AS total_amount, {_fixed("c.trip_distance")} AS trip_distance,
           TRY_CAST(trunc(c.passenger_count) AS SMALLINT) AS passenger_count,
           {_fixed("c.trip_duration", 8, 2)} AS trip_duration
    FROM clean c JOIN dim_time t
      ON CAST(c.tpep_pickup_datetime AS DATE) = t.pickup_date AND hour(c.tpep_pickup_datetime) = t.hour)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CLEANING_PREFIX = _with(RAW_TRIPS_CTE, DURATION_CTE, REASON_CTE, CLEAN_CTE)
STAR_PREFIX = _with(RAW_TRIPS_CTE, DURATION_CTE, REASON_CTE, CLEAN_CTE, ZONES_CTE, LOCATION_CTE, DIM_TIME_CTE, FACT_CTE)


def _mean(col: str) -> str:
    """Exactly rounded mean of a two-decimal (or integer) column, as double."""
    s = f"(SUM({col}) * 100)"
    n = f"COUNT({col})"
    return f"CAST(sign({s}) * ((2 * CAST(abs({s}) AS HUGEINT) + {n}) // (2 * {n})) AS DOUBLE) / 100"


def _money(col: str) -> str:
    return f"CAST(SUM({col}) AS DOUBLE)"


# ------------------------------------------------------------- scans and cleaning

RAW_TRIPS_SQL = _with(RAW_TRIPS_CTE) + f"SELECT {RAW_COLUMNS} FROM raw"

ZONES_SQL = _with(ZONES_CTE) + "SELECT LocationID, Borough, Zone FROM zones"

DURATION_SQL = _with(RAW_TRIPS_CTE, DURATION_CTE) + f"SELECT {RAW_COLUMNS}, trip_duration FROM dur"


def rule_sql(name: str) -> str:
    """Raw rows passing one rule, columns unchanged (duration added for its rule)."""
    extra = ", trip_duration" if name == "duration_range" else ""
    return _with(RAW_TRIPS_CTE, DURATION_CTE) + f"SELECT {RAW_COLUMNS}{extra} FROM dur WHERE {RULE_PREDICATES[name]}"


RULE_SQL = {name: rule_sql(name) for name in RULE_PREDICATES}

TIP_FILLED = "CASE WHEN tip_amount IS NULL OR (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE tip_amount END"

FILL_TIP_SQL = _with(RAW_TRIPS_CTE) + (
    "SELECT " + RAW_COLUMNS.replace("tip_amount,", f"{TIP_FILLED} AS tip_amount,") + " FROM raw"
)

CLEAN_TRIPS_SQL = CLEANING_PREFIX + "SELECT * FROM clean"

REJECTS_SQL = _with(RAW_TRIPS_CTE, DURATION_CTE, REASON_CTE) + (
    f"SELECT {RAW_COLUMNS}, trip_duration, reason FROM flagged WHERE reason IS NOT NULL"
)

PROJECTED_CLEAN_SQL = CLEANING_PREFIX + (
    "SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, payment_type, fare_amount, "
    "tip_amount, total_amount, trip_distance, passenger_count, trip_duration FROM clean"
)

_AUDIT_BODY = """,
per_file AS (
    SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows_before,
           CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_after
    FROM flagged GROUP BY source_file),
with_total AS (
    SELECT * FROM per_file
    UNION ALL SELECT NULL, CAST(COALESCE(SUM(rows_before), 0) AS BIGINT), CAST(COALESCE(SUM(rows_after), 0) AS BIGINT) FROM per_file)
SELECT source_file, rows_before, rows_after, rows_before - rows_after AS rows_dropped,
       CASE WHEN rows_before = 0 THEN NULL
            ELSE CAST((2000 * CAST(rows_before - rows_after AS HUGEINT) + rows_before) // (2 * rows_before) AS DOUBLE) / 10
       END AS pct_dropped
FROM with_total"""

AUDIT_SQL = _with(RAW_TRIPS_CTE, DURATION_CTE, REASON_CTE).rstrip("\n") + _AUDIT_BODY

DROP_REASONS_SQL = _with(RAW_TRIPS_CTE, DURATION_CTE, REASON_CTE).rstrip("\n") + """,
outcomes(reason, reason_order) AS (VALUES
    ('null_keys', 1), ('pickup_window', 2), ('distance_range', 3), ('fare_range', 4),
    ('positive_total', 5), ('passenger_range', 6), ('duration_range', 7), ('kept', 8), ('tip_filled', 9)),
sources AS (SELECT DISTINCT source_file FROM raw),
tagged AS (
    SELECT source_file, COALESCE(reason, 'kept') AS reason FROM flagged
    UNION ALL
    SELECT source_file, 'tip_filled' FROM flagged
    WHERE reason IS NULL AND (tip_amount IS NULL OR (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'))))
SELECT s.source_file, o.reason, CAST(o.reason_order AS INTEGER) AS reason_order,
       CAST((SELECT COUNT(*) FROM tagged t WHERE t.source_file = s.source_file AND t.reason = o.reason) AS BIGINT) AS rows
FROM sources s, outcomes o"""

# ------------------------------------------------------------- dimensions

LOCATION_SQL = _with(ZONES_CTE, LOCATION_CTE) + "SELECT location_id, zone, borough, city FROM loc"

TIME_GRAIN_SQL = CLEANING_PREFIX.rstrip("\n") + """,
grain AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
                 CAST(hour(tpep_pickup_datetime) AS SMALLINT) AS hour FROM clean)
SELECT pickup_date, hour FROM grain"""

TIME_KEYS_SQL = STAR_PREFIX + "SELECT time_id, pickup_date, hour FROM dim_time"

TIME_DIMENSION_SQL = STAR_PREFIX + (
    "SELECT time_id, pickup_date, year, quarter, month, day, hour, day_of_week, is_weekend FROM dim_time"
)

TIME_LOOKUP_SQL = STAR_PREFIX + """SELECT c.source_file, c.tpep_pickup_datetime, t.pickup_date, t.hour, t.time_id
FROM clean c JOIN dim_time t
  ON CAST(c.tpep_pickup_datetime AS DATE) = t.pickup_date AND hour(c.tpep_pickup_datetime) = t.hour"""

TABLE_COUNTS_SQL = STAR_PREFIX + """SELECT 'dim_payment' AS table_name, CAST(6 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_service', CAST(2 AS BIGINT)
UNION ALL SELECT 'dim_pickup_location', CAST(COUNT(*) AS BIGINT) FROM loc
UNION ALL SELECT 'dim_dropoff_location', CAST(COUNT(*) AS BIGINT) FROM loc
UNION ALL SELECT 'dim_time', CAST(COUNT(*) AS BIGINT) FROM dim_time
UNION ALL SELECT 'fact_trip', CAST(COUNT(*) AS BIGINT) FROM fact"""

RECONCILIATION_SQL = STAR_PREFIX + """SELECT
    (SELECT CAST(COUNT(*) AS BIGINT) FROM raw) AS raw_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM clean) AS clean_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM fact) AS fact_rows,
    (SELECT COUNT(*) FROM fact) = (SELECT COUNT(*) FROM clean) AS counts_match,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM dim_time) AS time_rows,
    (SELECT MIN(t.pickup_date) FROM fact f JOIN dim_time t USING (time_id)) AS first_pickup_date,
    (SELECT MAX(t.pickup_date) FROM fact f JOIN dim_time t USING (time_id)) AS last_pickup_date,
    (SELECT CAST(MIN(t.hour) AS SMALLINT) FROM fact f JOIN dim_time t USING (time_id)) AS min_hour,
    (SELECT CAST(MAX(t.hour) AS SMALLINT) FROM fact f JOIN dim_time t USING (time_id)) AS max_hour"""

# ------------------------------------------------------------- reports

BOROUGH_FLOWS_BODY = f"""SELECT pu.borough AS pickup_borough, dl.borough AS dropoff_borough,
       CAST(COUNT(*) AS BIGINT) AS trip_count, {_money("f.total_amount")} AS total_revenue,
       {_mean("f.trip_distance")} AS avg_trip_distance, {_mean("f.trip_duration")} AS avg_trip_duration_minutes
FROM fact f JOIN loc pu ON f.pickup_location_id = pu.location_id
JOIN loc dl ON f.dropoff_location_id = dl.location_id
GROUP BY pu.borough, dl.borough"""

BOROUGH_FLOWS_SQL = STAR_PREFIX + BOROUGH_FLOWS_BODY

APPEND_COUNTS_SQL = STAR_PREFIX + """SELECT s.source_file, CAST(COUNT(c.source_file) AS BIGINT) AS rows_appended
FROM (VALUES ('trips_2024_01'), ('trips_2024_02'), ('trips_2024_03')) AS s(source_file)
LEFT JOIN clean c ON c.source_file = s.source_file
GROUP BY s.source_file"""
