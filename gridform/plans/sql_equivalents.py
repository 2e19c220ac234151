"""The model's tables stated in plain SQL (DuckDB dialect), for checking the Spark plans.

Each constant is one complete query over the raw extracts, registered as
views under their table names. The tests run a Spark job and the matching
query and compare the results as multisets. The SQL restates each rule
directly (window numbering, `IS NOT DISTINCT FROM` joins) instead of
following the distributed plans, so agreement is a real check.
"""

from __future__ import annotations

from . import model

_INT = r"'[+-]?[0-9]+'"
_DEC = r"'[+-]?[0-9]+([.][0-9]+)?'"
_ISO = r"'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"
_DMY = r"'([0-9]{1,2})-?([0-9]{1,2})-?([0-9]{2,4})'"


def _txt(c: str) -> str:
    return f"NULLIF({c}, '') AS {c}"


def _int(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_INT}) THEN TRY_CAST({c} AS BIGINT) END AS {alias or c}"


def _dec(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DEC}) THEN TRY_CAST({c} AS DOUBLE) END AS {alias or c}"


def _iso_expr(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, {_ISO}) AND TRY_CAST(substr({c}, 1, 4) AS INTEGER) "
        f"BETWEEN 1678 AND 2261 THEN TRY_CAST({c} AS DATE) END"
    )


def _iso(c: str) -> str:
    return f"{_iso_expr(c)} AS {c}"


def _bad(c: str) -> str:
    return f"(NULLIF({c}, '') IS NOT NULL AND {_iso_expr(c)} IS NULL)"


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_quote(v) for v in values)


def _case_map(col: str, mapping) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE {col} {whens} END"


_PHASE_PATTERN = _quote(f"({'|'.join(model.PHASES)}) ([0-9]*)")

_sp_fix = (
    "CASE WHEN delivery = 'TRAIN' AND START_DATE = '1199-11-22' THEN '1999-11-22' "
    "WHEN delivery = 'TRAIN' AND START_DATE = '1199-12-08' THEN '1999-12-08' ELSE START_DATE END"
)

BASE_CTES = f"""
sp_fixed AS (
  SELECT ACCT_NBR, SUCCESSOR,
         CASE WHEN delivery = 'TRAIN' AND SUPPLIER = 'Π' THEN 'π' ELSE SUPPLIER END AS SUPPLIER,
         CASE WHEN delivery = 'TRAIN' AND SUPPLIER_TO = 'Π' THEN 'π' ELSE SUPPLIER_TO END AS SUPPLIER_TO,
         {_sp_fix} AS START_DATE, END_DATE, delivery
  FROM supply_periods
),
md_texts AS (
  SELECT DISTINCT NULLIF(v, '') AS raw_value
  FROM (SELECT INITIAL_DETECTION_DATE AS v FROM theft_cases UNION ALL SELECT DETECTION_DATE FROM theft_cases)
  WHERE NULLIF(v, '') IS NOT NULL
),
md_parts AS (
  SELECT raw_value, regexp_matches(dashed, {_DMY}) AS matched,
         regexp_extract(dashed, {_DMY}, ['d', 'm', 'y']) AS p
  FROM (SELECT raw_value, regexp_replace(raw_value, '[^0-9]', '-', 'g') AS dashed FROM md_texts)
),
md_ints AS (
  SELECT raw_value,
         CASE WHEN matched THEN CAST(p.d AS BIGINT) END AS day,
         CASE WHEN matched THEN CAST(p.m AS BIGINT) END AS month,
         CASE WHEN matched THEN CASE WHEN CAST(p.y AS BIGINT) < 100 THEN CAST(p.y AS BIGINT) + 2000
                                     ELSE CAST(p.y AS BIGINT) END END AS year
  FROM md_parts
),
mixed_date_values AS (
  SELECT raw_value, day, month, year, parsed, parsed IS NULL AS rejected
  FROM (SELECT *, CASE WHEN year BETWEEN 1678 AND 2261
                       THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS parsed
        FROM md_ints)
),
ingest_meter_readings AS (
  SELECT {_txt('ACCT_NBR')}, {_int('SUCCESSOR')}, {_txt('BS_RATE')}, {_txt('MS_METER_NBR')},
         {_dec('CSS_MS_HS_USE')}, {_iso('MEASUREMENT_DATE')}, delivery
  FROM meter_readings WHERE NOT {_bad('MEASUREMENT_DATE')}
),
ingest_account_records AS (
  SELECT {_txt('ACCT_NBR')}, {_int('SUCCESSOR')}, {_txt('VOLTAGE')}, {_dec('CONTRACT_CAPACITY')},
         {_txt('PARNO')}, {_txt('XRHSH')}, {_txt('ACCT_CONTROL')}, {_dec('ACCT_WGS84_X')},
         {_dec('ACCT_WGS84_Y')}, delivery
  FROM account_records
),
ingest_supply_periods AS (
  SELECT {_txt('ACCT_NBR')}, {_int('SUCCESSOR')}, {_txt('SUPPLIER')}, {_txt('SUPPLIER_TO')},
         {_iso('START_DATE')}, {_iso('END_DATE')}, delivery
  FROM sp_fixed WHERE NOT {_bad('START_DATE')} AND NOT {_bad('END_DATE')}
),
ingest_service_requests AS (
  SELECT {_txt('ACCT_NBR')}, {_int('SUCCESSOR')}, {_txt('REQUEST_TYPE')},
         CASE WHEN COMPL_REQUEST_STATUS = 'compl' THEN TRUE
              WHEN COMPL_REQUEST_STATUS = 'incompl' THEN FALSE END AS COMPL_REQUEST_STATUS,
         {_iso('REQUEST_DATE')}, {_iso('COMPLETION_DATE')}, delivery
  FROM service_requests WHERE NOT {_bad('REQUEST_DATE')} AND NOT {_bad('COMPLETION_DATE')}
),
ingest_theft_cases AS (
  SELECT {_txt('ACCT_NBR')}, {_int('SUCCESSOR')}, {_txt('INITIAL_DETECTION_DATE')},
         {_txt('DETECTION_DATE')}, {_iso('HMANAF')}, {_dec('NON_REGISTERED_ENERGY')},
         {_txt('DETECTION_METHOD')}, {_txt('DETECTION_PLACE')}
  FROM theft_cases WHERE NOT {_bad('HMANAF')}
),
ingest_scoring_list AS (
  SELECT {_txt('ACCT_NBR')}, {_int('SUCCESSOR')}, {_txt('PREDICTION')} FROM scoring_list
),
ingest_power_codes AS (SELECT {_txt('PARNO')}, {_txt('DESCRIPTION')} FROM power_codes),
ingest_rate_codes AS (SELECT {_txt('BS_RATE')}, {_txt('DESCRIPTION')} FROM rate_codes),
ingest_supplier_codes AS (SELECT {_txt('SUPPLIER')}, {_txt('SUPPLIER_NAME')} FROM supplier_codes),
ingest_use_codes AS (SELECT {_txt('XRHSH')}, {_txt('DESCRIPTION')} FROM use_codes),
ingest_rejects AS (
  SELECT 'meter_readings' AS source_table, 'MEASUREMENT_DATE' AS column_name,
         MEASUREMENT_DATE AS raw_value, ACCT_NBR, SUCCESSOR
  FROM meter_readings WHERE {_bad('MEASUREMENT_DATE')}
  UNION ALL SELECT 'supply_periods', 'START_DATE', START_DATE, ACCT_NBR, SUCCESSOR
  FROM sp_fixed WHERE {_bad('START_DATE')}
  UNION ALL SELECT 'supply_periods', 'END_DATE', END_DATE, ACCT_NBR, SUCCESSOR
  FROM sp_fixed WHERE {_bad('END_DATE')}
  UNION ALL SELECT 'service_requests', 'REQUEST_DATE', REQUEST_DATE, ACCT_NBR, SUCCESSOR
  FROM service_requests WHERE {_bad('REQUEST_DATE')}
  UNION ALL SELECT 'service_requests', 'COMPLETION_DATE', COMPLETION_DATE, ACCT_NBR, SUCCESSOR
  FROM service_requests WHERE {_bad('COMPLETION_DATE')}
  UNION ALL SELECT 'theft_cases', 'INITIAL_DETECTION_DATE', t.INITIAL_DETECTION_DATE, t.ACCT_NBR, t.SUCCESSOR
  FROM theft_cases t JOIN mixed_date_values m ON m.raw_value = t.INITIAL_DETECTION_DATE WHERE m.rejected
  UNION ALL SELECT 'theft_cases', 'DETECTION_DATE', t.DETECTION_DATE, t.ACCT_NBR, t.SUCCESSOR
  FROM theft_cases t JOIN mixed_date_values m ON m.raw_value = t.DETECTION_DATE WHERE m.rejected
  UNION ALL SELECT 'theft_cases', 'HMANAF', HMANAF, ACCT_NBR, SUCCESSOR
  FROM theft_cases WHERE {_bad('HMANAF')}
),
conform_readings AS (
  SELECT ACCT_NBR, SUCCESSOR AS successor, BS_RATE AS rate, MS_METER_NBR,
         CSS_MS_HS_USE AS energy, MEASUREMENT_DATE AS date
  FROM ingest_meter_readings
),
conform_records AS (
  SELECT ACCT_NBR, SUCCESSOR AS successor,
         CASE WHEN VOLTAGE IN ({_in_list(model.VOLTAGES)}) THEN VOLTAGE END AS voltage,
         CONTRACT_CAPACITY AS capacity, PARNO AS power_name, XRHSH AS use, ACCT_CONTROL AS control,
         ACCT_WGS84_X AS x, ACCT_WGS84_Y AS y, delivery = 'TEST' AS test
  FROM ingest_account_records
),
conform_supply_periods AS (
  SELECT ACCT_NBR, SUCCESSOR AS successor, SUPPLIER AS supplier, SUPPLIER_TO AS next_supplier,
         START_DATE AS startdate, END_DATE AS enddate
  FROM ingest_supply_periods
),
conform_requests AS (
  SELECT ACCT_NBR, SUCCESSOR AS successor, COALESCE(NULLIF(REQUEST_TYPE, ''), 'unknown') AS type,
         COMPL_REQUEST_STATUS AS status, REQUEST_DATE AS startdate, COMPLETION_DATE AS enddate
  FROM ingest_service_requests
),
conform_thefts AS (
  SELECT t.ACCT_NBR, t.SUCCESSOR AS successor,
         COALESCE(a.parsed, DATE '{model.DEFAULT_MISSING_DATE}') AS date,
         COALESCE(b.parsed, DATE '{model.DEFAULT_MISSING_DATE}') AS confirmdate,
         t.NON_REGISTERED_ENERGY AS energy, t.DETECTION_METHOD AS method, t.DETECTION_PLACE AS place
  FROM ingest_theft_cases t
  LEFT JOIN mixed_date_values a ON a.raw_value = t.INITIAL_DETECTION_DATE
  LEFT JOIN mixed_date_values b ON b.raw_value = t.DETECTION_DATE
  WHERE NOT COALESCE(a.rejected, FALSE) AND NOT COALESCE(b.rejected, FALSE)
),
conform_powers AS (
  SELECT CASE WHEN regexp_matches(DESCRIPTION, {_PHASE_PATTERN})
              THEN regexp_extract(DESCRIPTION, {_PHASE_PATTERN}, 1) END AS phase,
         CASE WHEN regexp_matches(DESCRIPTION, {_PHASE_PATTERN})
                   AND regexp_extract(DESCRIPTION, {_PHASE_PATTERN}, 2) <> ''
              THEN TRY_CAST(regexp_extract(DESCRIPTION, {_PHASE_PATTERN}, 2) AS BIGINT) END AS power,
         DESCRIPTION AS description, PARNO AS power_name
  FROM ingest_power_codes
),
conform_rates AS (SELECT BS_RATE AS rate, DESCRIPTION AS rate_name FROM ingest_rate_codes),
conform_suppliers AS (SELECT SUPPLIER AS supplier, SUPPLIER_NAME AS supplier_name FROM ingest_supplier_codes),
conform_uses AS (SELECT XRHSH AS use, DESCRIPTION AS use_name FROM ingest_use_codes),
conform_tests AS (SELECT ACCT_NBR, SUCCESSOR AS successor FROM ingest_scoring_list),
all_accounts AS (
  SELECT DISTINCT NULLIF(ACCT_NBR, '') AS ACCT_NBR FROM (
    SELECT ACCT_NBR FROM meter_readings UNION ALL SELECT ACCT_NBR FROM theft_cases
    UNION ALL SELECT ACCT_NBR FROM account_records UNION ALL SELECT ACCT_NBR FROM supply_periods
    UNION ALL SELECT ACCT_NBR FROM service_requests UNION ALL SELECT ACCT_NBR FROM scoring_list)
),
dim_accounts AS (
  SELECT row_number() OVER (ORDER BY ACCT_NBR ASC NULLS LAST) - 1 AS account_id, ACCT_NBR FROM all_accounts
),
dim_meters AS (
  SELECT row_number() OVER (ORDER BY MS_METER_NBR ASC NULLS LAST) - 1 AS meter_id, MS_METER_NBR
  FROM (SELECT DISTINCT NULLIF(MS_METER_NBR, '') AS MS_METER_NBR FROM meter_readings)
),
dim_methods AS (
  SELECT row_number() OVER (ORDER BY method) - 1 AS method_id, method,
         {_case_map('method', model.METHOD_LABELS)} AS method_eng
  FROM (SELECT DISTINCT NULLIF(DETECTION_METHOD, '') AS method FROM theft_cases) WHERE method IS NOT NULL
),
dim_places AS (
  SELECT row_number() OVER (ORDER BY place) - 1 AS place_id, place,
         {_case_map('place', model.PLACE_LABELS)} AS place_eng
  FROM (SELECT DISTINCT NULLIF(DETECTION_PLACE, '') AS place FROM theft_cases) WHERE place IS NOT NULL
),
dim_powers AS (
  SELECT row_number() OVER (ORDER BY k.power_name ASC NULLS FIRST, p.power ASC NULLS FIRST,
                                     p.description ASC NULLS FIRST, p.phase ASC NULLS FIRST) - 1 AS power_id,
         p.phase, p.power, p.description, k.power_name
  FROM (SELECT DISTINCT NULLIF(PARNO, '') AS power_name FROM account_records) k
  LEFT JOIN conform_powers p ON p.power_name IS NOT DISTINCT FROM k.power_name
),
dim_rates AS (
  SELECT row_number() OVER (ORDER BY r.rate_name ASC NULLS FIRST, k.rate ASC NULLS FIRST) - 1 AS rate_id,
         r.rate_name, k.rate
  FROM (SELECT DISTINCT NULLIF(BS_RATE, '') AS rate FROM meter_readings) k
  LEFT JOIN conform_rates r ON r.rate IS NOT DISTINCT FROM k.rate
),
dim_suppliers AS (
  SELECT row_number() OVER (ORDER BY s.supplier_name ASC NULLS FIRST, k.supplier ASC) - 1 AS supplier_id,
         s.supplier_name, k.supplier
  FROM (SELECT DISTINCT supplier FROM (
          SELECT NULLIF(SUPPLIER, '') AS supplier FROM sp_fixed
          UNION ALL SELECT NULLIF(SUPPLIER_TO, '') FROM sp_fixed) WHERE supplier IS NOT NULL) k
  LEFT JOIN conform_suppliers s ON s.supplier IS NOT DISTINCT FROM k.supplier
),
dim_uses AS (
  SELECT row_number() OVER (ORDER BY k.use ASC NULLS LAST, u.use_name ASC NULLS LAST) - 1 AS use_id,
         u.use_name, k.use
  FROM (SELECT DISTINCT NULLIF(XRHSH, '') AS use FROM account_records) k
  LEFT JOIN conform_uses u ON u.use IS NOT DISTINCT FROM k.use
),
fact_consumptions AS (
  SELECT a.account_id, c.successor, r.rate_id, m.meter_id, c.energy, c.date
  FROM conform_readings c
  JOIN dim_accounts a ON a.ACCT_NBR IS NOT DISTINCT FROM c.ACCT_NBR
  JOIN dim_meters m ON m.MS_METER_NBR IS NOT DISTINCT FROM c.MS_METER_NBR
  JOIN dim_rates r ON r.rate IS NOT DISTINCT FROM c.rate
),
fact_powerthefts AS (
  SELECT a.account_id, t.successor, m.method_id, p.place_id, t.energy, t.date, t.confirmdate
  FROM conform_thefts t
  JOIN dim_accounts a ON a.ACCT_NBR IS NOT DISTINCT FROM t.ACCT_NBR
  JOIN dim_methods m ON m.method = t.method
  JOIN dim_places p ON p.place = t.place
),
fact_records_and_locations AS (
  SELECT a.account_id, r.successor, r.voltage, r.capacity, p.power_id, u.use_id, r.control, r.x, r.y, r.test
  FROM conform_records r
  JOIN dim_accounts a ON a.ACCT_NBR IS NOT DISTINCT FROM r.ACCT_NBR
  JOIN dim_powers p ON p.power_name IS NOT DISTINCT FROM r.power_name
  JOIN dim_uses u ON u.use IS NOT DISTINCT FROM r.use
),
fact_locations AS (SELECT DISTINCT account_id, x, y FROM fact_records_and_locations),
fact_records AS (
  SELECT account_id, successor, voltage, capacity, power_id, use_id, control, test
  FROM fact_records_and_locations
),
fact_representations AS (
  SELECT a.account_id, s.successor, d.supplier_id, n.supplier_id AS next_supplier_id, s.startdate, s.enddate
  FROM conform_supply_periods s
  JOIN dim_accounts a ON a.ACCT_NBR IS NOT DISTINCT FROM s.ACCT_NBR
  JOIN dim_suppliers d ON d.supplier = s.supplier
  LEFT JOIN dim_suppliers n ON n.supplier = s.next_supplier
),
fact_requests AS (
  SELECT a.account_id, r.successor, r.type, r.status, r.startdate, r.enddate
  FROM conform_requests r JOIN dim_accounts a ON a.ACCT_NBR IS NOT DISTINCT FROM r.ACCT_NBR
),
fact_tests AS (
  SELECT a.account_id, t.successor
  FROM conform_tests t LEFT JOIN dim_accounts a ON a.ACCT_NBR IS NOT DISTINCT FROM t.ACCT_NBR
)
"""


def query(select: str) -> str:
    """A complete query: the model's tables as CTEs, then `select`."""
    return f"WITH {BASE_CTES.strip()}\n{select.strip()}\n"


def _table(name: str, columns: str = "*") -> str:
    return query(f"SELECT {columns} FROM {name}")


# Typed inputs and rejects.
INGEST_METER_READINGS = _table("ingest_meter_readings")
INGEST_ACCOUNT_RECORDS = _table("ingest_account_records")
INGEST_SUPPLY_PERIODS = _table("ingest_supply_periods")
INGEST_SERVICE_REQUESTS = _table("ingest_service_requests")
INGEST_THEFT_CASES = _table("ingest_theft_cases")
INGEST_SCORING_LIST = _table("ingest_scoring_list")
INGEST_POWER_CODES = _table("ingest_power_codes")
INGEST_RATE_CODES = _table("ingest_rate_codes")
INGEST_SUPPLIER_CODES = _table("ingest_supplier_codes")
INGEST_USE_CODES = _table("ingest_use_codes")
INGEST_REJECTS = _table("ingest_rejects")
MIXED_DATE_VALUES = _table("mixed_date_values")

# Conformed tables.
CONFORM_READINGS = _table("conform_readings")
CONFORM_RECORDS = _table("conform_records")
CONFORM_SUPPLY_PERIODS = _table("conform_supply_periods")
CONFORM_REQUESTS = _table("conform_requests")
CONFORM_THEFTS = _table("conform_thefts")
CONFORM_POWERS = _table("conform_powers")
CONFORM_RATES = _table("conform_rates")
CONFORM_SUPPLIERS = _table("conform_suppliers")
CONFORM_USES = _table("conform_uses")
CONFORM_TESTS = _table("conform_tests")

# Dimensions.
DIM_ACCOUNTS = _table("dim_accounts")
DIM_METERS = _table("dim_meters")
DIM_METHODS = _table("dim_methods")
DIM_PLACES = _table("dim_places")
DIM_POWERS = _table("dim_powers")
DIM_RATES = _table("dim_rates")
DIM_SUPPLIERS = _table("dim_suppliers")
DIM_USES = _table("dim_uses")

# Facts.
FACT_CONSUMPTIONS = _table("fact_consumptions")
FACT_POWERTHEFTS = _table("fact_powerthefts")
FACT_RECORDS_AND_LOCATIONS = _table("fact_records_and_locations")
FACT_LOCATIONS = _table("fact_locations")
FACT_RECORDS = _table("fact_records")
FACT_REPRESENTATIONS = _table("fact_representations")
FACT_REQUESTS = _table("fact_requests")
FACT_TESTS = _table("fact_tests")

# Readings with ids where the accounts come from the readings alone.
READINGS_WITH_OWN_ACCOUNTS = query(
    """
SELECT a.account_id, c.successor, r.rate_id, m.meter_id, c.energy, c.date
FROM conform_readings c
JOIN (SELECT row_number() OVER (ORDER BY ACCT_NBR ASC NULLS LAST) - 1 AS account_id, ACCT_NBR
      FROM (SELECT DISTINCT NULLIF(ACCT_NBR, '') AS ACCT_NBR FROM meter_readings)) a
  ON a.ACCT_NBR IS NOT DISTINCT FROM c.ACCT_NBR
JOIN dim_meters m ON m.MS_METER_NBR IS NOT DISTINCT FROM c.MS_METER_NBR
JOIN dim_rates r ON r.rate IS NOT DISTINCT FROM c.rate
"""
)

# Readings joined back to their dimensions.
CONSUMPTIONS_DENORMALIZED = query(
    """
SELECT a.ACCT_NBR, f.successor, r.rate, r.rate_name, m.MS_METER_NBR, f.energy, f.date
FROM fact_consumptions f
JOIN dim_accounts a ON a.account_id = f.account_id
JOIN dim_meters m ON m.meter_id = f.meter_id
JOIN dim_rates r ON r.rate_id = f.rate_id
"""
)

_OUTPUT_SOURCES = [
    ("accounts", "dim_accounts"),
    ("meters", "dim_meters"),
    ("methods", "dim_methods"),
    ("places", "dim_places"),
    ("powers", "dim_powers"),
    ("rates", "dim_rates"),
    ("suppliers", "dim_suppliers"),
    ("uses", "dim_uses"),
    ("factored_consumptions", "fact_consumptions"),
    ("factored_locations", "fact_locations"),
    ("factored_powerthefts", "fact_powerthefts"),
    ("factored_records", "fact_records"),
    ("factored_representations", "fact_representations"),
    ("factored_requests", "fact_requests"),
    ("tests", "fact_tests"),
]
_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{out}' AS table_name, count(*)::BIGINT AS rows FROM {src}" for out, src in _OUTPUT_SOURCES
)

# Row counts of the fifteen published tables.
PUBLISHED_ROW_COUNTS = query(_ROW_COUNTS)

# The published row counts with a round-trip flag that must be true.
ARROW_ROUND_TRIP = query(f"SELECT table_name, rows, TRUE AS same FROM ({_ROW_COUNTS})")

_TYPED_VIEWS = {t: f"ingest_{t}" for t in model.RAW_TABLES}
_OUTPUT_VIEWS = dict(_OUTPUT_SOURCES)


def _profile_sql(schemas, views) -> str:
    parts = []
    for table, cols in schemas.items():
        for col, typ in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{typ}' AS data_type, "
                f"count(*)::BIGINT AS rows, count({col})::BIGINT AS non_null FROM {views[table]}"
            )
    return query(" UNION ALL ".join(parts))


# Row count, type and non-NULL count per column of the typed inputs and the outputs.
PROFILE_TYPED_INPUTS = _profile_sql(model.TYPED_SCHEMAS, _TYPED_VIEWS)
PROFILE_OUTPUTS = _profile_sql(model.OUTPUT_SCHEMAS, _OUTPUT_VIEWS)

# Rows whose delivery file disagrees with the customer record's split flag.
SPLIT_DISAGREEMENTS = query(
    """
SELECT r.source, r.ACCT_NBR, r.SUCCESSOR, r.delivery, f.flags_seen
FROM (SELECT 'meter_readings' AS source, ACCT_NBR, SUCCESSOR, delivery FROM ingest_meter_readings
      UNION ALL SELECT 'supply_periods', ACCT_NBR, SUCCESSOR, delivery FROM ingest_supply_periods
      UNION ALL SELECT 'service_requests', ACCT_NBR, SUCCESSOR, delivery FROM ingest_service_requests) r
JOIN (SELECT ACCT_NBR, successor, max(test::INTEGER) AS any_test, max((NOT test)::INTEGER) AS any_train,
             count(DISTINCT test)::BIGINT AS flags_seen
      FROM conform_records GROUP BY ACCT_NBR, successor) f
  ON f.ACCT_NBR IS NOT DISTINCT FROM r.ACCT_NBR AND f.successor IS NOT DISTINCT FROM r.SUCCESSOR
WHERE CASE WHEN r.delivery = 'TEST' THEN f.any_train = 1 ELSE f.any_test = 1 END
"""
)

# Customer pairs used by a table but without a customer record.
ORPHAN_CUSTOMER_KEYS = query(
    """
SELECT source, ACCT_NBR, successor, count(*)::BIGINT AS rows
FROM (SELECT 'readings' AS source, ACCT_NBR, successor FROM conform_readings
      UNION ALL SELECT 'thefts', ACCT_NBR, successor FROM conform_thefts
      UNION ALL SELECT 'supply_periods', ACCT_NBR, successor FROM conform_supply_periods
      UNION ALL SELECT 'requests', ACCT_NBR, successor FROM conform_requests
      UNION ALL SELECT 'tests', ACCT_NBR, successor FROM conform_tests) s
WHERE NOT EXISTS (SELECT 1 FROM conform_records r
                  WHERE r.ACCT_NBR IS NOT DISTINCT FROM s.ACCT_NBR
                    AND r.successor IS NOT DISTINCT FROM s.successor)
GROUP BY source, ACCT_NBR, successor
"""
)

# Power codes ranked by phase list order, kVA, description and code, NULLs last.
POWER_CODE_RANK = query(
    f"""
SELECT row_number() OVER (ORDER BY CASE phase WHEN {_quote(model.PHASES[0])} THEN 1
                                              WHEN {_quote(model.PHASES[1])} THEN 2 END ASC NULLS LAST,
                                   power ASC NULLS LAST, description ASC NULLS LAST,
                                   power_name ASC NULLS LAST) - 1 AS rank,
       phase, power, description, power_name
FROM conform_powers
"""
)

# Records whose customer pair occurs more than once; all copies.
DUPLICATE_RECORD_KEYS = query(
    """
SELECT r.* FROM conform_records r
JOIN (SELECT ACCT_NBR, successor FROM conform_records GROUP BY ACCT_NBR, successor HAVING count(*) > 1) d
  ON d.ACCT_NBR IS NOT DISTINCT FROM r.ACCT_NBR AND d.successor IS NOT DISTINCT FROM r.successor
"""
)

# Locations of accounts with more than one distinct position.
DUPLICATE_LOCATION_ACCOUNTS = query(
    """
SELECT l.* FROM fact_locations l
JOIN (SELECT account_id FROM fact_locations GROUP BY account_id HAVING count(*) > 1) d
  ON d.account_id IS NOT DISTINCT FROM l.account_id
"""
)

# Dimension members whose code table gives no name.
UNDESCRIBED_CODES = query(
    """
SELECT 'suppliers' AS dimension, supplier_id AS id, supplier AS code FROM dim_suppliers WHERE supplier_name IS NULL
UNION ALL SELECT 'rates', rate_id, rate FROM dim_rates WHERE rate_name IS NULL
UNION ALL SELECT 'powers', power_id, power_name FROM dim_powers WHERE description IS NULL
UNION ALL SELECT 'uses', use_id, use FROM dim_uses WHERE use_name IS NULL
"""
)


def _balance(fact: str, source: str, target: str, misses: list[str]) -> str:
    dropped = " OR ".join(misses) if misses else "FALSE"
    return (
        f"SELECT '{fact}' AS fact_table, (SELECT count(*) FROM {source})::BIGINT AS rows_in, "
        f"(SELECT count(*) FROM {target})::BIGINT AS rows_out, "
        f"(SELECT count(*) FROM {source} s WHERE {dropped})::BIGINT AS dropped"
    )


def _miss(dim: str, key: str, col: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} IS NOT DISTINCT FROM s.{col})"


_ACC = _miss("dim_accounts", "ACCT_NBR", "ACCT_NBR")

# Input rows dropped by key swaps and rows added by repeated codes, per fact table.
FACT_ROW_BALANCE = query(
    "SELECT fact_table, rows_in, rows_out, dropped, (rows_out - (rows_in - dropped))::BIGINT AS extra FROM ("
    + " UNION ALL ".join(
        [
            _balance(
                "factored_consumptions",
                "conform_readings",
                "fact_consumptions",
                [_ACC, _miss("dim_meters", "MS_METER_NBR", "MS_METER_NBR"), _miss("dim_rates", "rate", "rate")],
            ),
            _balance(
                "factored_powerthefts",
                "conform_thefts",
                "fact_powerthefts",
                [_ACC, _miss("dim_methods", "method", "method"), _miss("dim_places", "place", "place")],
            ),
            _balance(
                "factored_records",
                "conform_records",
                "fact_records",
                [_ACC, _miss("dim_powers", "power_name", "power_name"), _miss("dim_uses", "use", "use")],
            ),
            _balance(
                "factored_representations",
                "conform_supply_periods",
                "fact_representations",
                [_ACC, _miss("dim_suppliers", "supplier", "supplier")],
            ),
            _balance("factored_requests", "conform_requests", "fact_requests", [_ACC]),
            _balance("tests", "conform_tests", "fact_tests", []),
        ]
    )
    + ")"
)


def _repeated(table: str, view: str, code: str, name: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {code} AS code, count(*)::BIGINT AS copies, "
        f"(count(DISTINCT {name}) + max(({name} IS NULL)::INTEGER))::BIGINT AS names "
        f"FROM {view} GROUP BY {code} HAVING count(*) > 1"
    )


# Codes listed more than once in a code table.
REPEATED_LOOKUP_CODES = query(
    " UNION ALL ".join(
        [
            _repeated("power_codes", "ingest_power_codes", "PARNO", "DESCRIPTION"),
            _repeated("rate_codes", "ingest_rate_codes", "BS_RATE", "DESCRIPTION"),
            _repeated("supplier_codes", "ingest_supplier_codes", "SUPPLIER", "SUPPLIER_NAME"),
            _repeated("use_codes", "ingest_use_codes", "XRHSH", "DESCRIPTION"),
        ]
    )
)


def _outside(table: str, column: str, allowed) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
        f"count(*)::BIGINT AS rows FROM {table} WHERE NULLIF({column}, '') IS NOT NULL "
        f"AND {column} NOT IN ({_in_list(allowed)}) GROUP BY {column}"
    )


# Raw values outside a column's declared list, with their row counts.
VALUES_OUTSIDE_LISTS = query(
    " UNION ALL ".join(
        [
            _outside("account_records", "VOLTAGE", model.VOLTAGES),
            _outside("service_requests", "COMPL_REQUEST_STATUS", model.STATUS_TRUE + model.STATUS_FALSE),
            _outside("service_requests", "REQUEST_TYPE", model.REQUEST_TYPES),
        ]
    )
)

# Requests and supply periods whose start is later than their end.
REVERSED_DATE_PAIRS = query(
    """
SELECT 'requests' AS source, ACCT_NBR, successor, startdate, enddate FROM conform_requests WHERE startdate > enddate
UNION ALL
SELECT 'supply_periods', ACCT_NBR, successor, startdate, enddate FROM conform_supply_periods WHERE startdate > enddate
"""
)

# Requests with a keyed patch per reversed request, completion set to the request date.
APPLY_REQUEST_PATCHES = query(
    """
SELECT r.ACCT_NBR, r.successor, r.type, r.status, r.startdate,
       CASE WHEN p.hit THEN p.new_enddate ELSE r.enddate END AS enddate
FROM conform_requests r
LEFT JOIN (SELECT DISTINCT ACCT_NBR, successor, startdate, enddate, startdate AS new_enddate, TRUE AS hit
           FROM conform_requests WHERE startdate > enddate) p
  ON p.ACCT_NBR IS NOT DISTINCT FROM r.ACCT_NBR AND p.successor IS NOT DISTINCT FROM r.successor
 AND p.startdate IS NOT DISTINCT FROM r.startdate AND p.enddate IS NOT DISTINCT FROM r.enddate
"""
)

# The quarantine of meter readings alone.
READING_REJECTS = query("SELECT * FROM ingest_rejects WHERE source_table = 'meter_readings'")

# Accounts of accepted readings that the customer records do not know.
UNKNOWN_READING_ACCOUNTS = query(
    """
SELECT r.ACCT_NBR, count(*)::BIGINT AS rows, min(r.MEASUREMENT_DATE) AS first_date,
       max(r.MEASUREMENT_DATE) AS last_date
FROM ingest_meter_readings r
WHERE NOT EXISTS (SELECT 1 FROM account_records a WHERE NULLIF(a.ACCT_NBR, '') IS NOT DISTINCT FROM r.ACCT_NBR)
GROUP BY r.ACCT_NBR
"""
)

# Readings and energy of each month and supplier, by looking up the period of every reading.
SUPPLIER_MONTHLY_ENERGY = query(
    """
SELECT date_trunc('month', r.date)::DATE AS month, r.supplier, count(*)::BIGINT AS readings, sum(r.energy) AS energy
FROM (SELECT c.*, (SELECT p.supplier FROM conform_supply_periods p
                   WHERE p.ACCT_NBR = c.ACCT_NBR AND p.successor = c.successor AND p.supplier IS NOT NULL
                     AND p.startdate <= c.date AND (p.enddate IS NULL OR c.date <= p.enddate)
                   ORDER BY p.startdate DESC, p.supplier LIMIT 1) AS supplier
      FROM (SELECT DISTINCT * FROM conform_readings WHERE date IS NOT NULL) c) r
GROUP BY ALL
"""
)

# Energy of each customer and month, by a row for every day that a reading covers.
CUSTOMER_MONTHLY_ENERGY = query(
    """
SELECT ACCT_NBR, successor, date_trunc('month', day)::DATE AS month, sum(energy / days) AS energy
FROM (SELECT *, date_diff('day', since, date) AS days, unnest(generate_series(since + INTERVAL 1 DAY, date, INTERVAL 1 DAY)) AS day
      FROM (SELECT ACCT_NBR, successor, date, sum(energy) AS energy,
                   coalesce(lag(date) OVER (PARTITION BY ACCT_NBR, successor, MS_METER_NBR ORDER BY date), date - 1) AS since
            FROM (SELECT DISTINCT * FROM conform_readings WHERE date IS NOT NULL)
            GROUP BY ACCT_NBR, successor, MS_METER_NBR, date)
      WHERE energy IS NOT NULL)
GROUP BY ALL
"""
)

# Daily energy of each customer beside the median of its peers.
PEER_ENERGY_COMPARISON = query(
    """
SELECT *, daily_energy / NULLIF(peer_median, 0) AS ratio
FROM (SELECT c.ACCT_NBR, c.successor, g.use, g.power_name, c.daily_energy,
             count(*) OVER w AS peers, median(c.daily_energy) OVER w AS peer_median
      FROM (SELECT ACCT_NBR, successor, sum(energy) FILTER (date > first) / date_diff('day', min(first), max(date)) AS daily_energy
            FROM (SELECT *, min(date) OVER (PARTITION BY ACCT_NBR, successor) AS first
                  FROM (SELECT DISTINCT * FROM conform_readings WHERE date IS NOT NULL))
            GROUP BY ACCT_NBR, successor
            HAVING max(date) > min(first)) c
      JOIN (SELECT DISTINCT ACCT_NBR, successor, use, power_name FROM conform_records) g
        ON g.ACCT_NBR IS NOT DISTINCT FROM c.ACCT_NBR AND g.successor IS NOT DISTINCT FROM c.successor
      WHERE c.daily_energy IS NOT NULL
      WINDOW w AS (PARTITION BY g.use, g.power_name))
"""
)
