"""The utility data model: raw extracts, code lists and fixed corrections.

Ten raw extracts come from an electricity distributor, every column as
text. Customers are identified by an account number and a numbered
successor (successive customers of one supply point). Records, readings,
supplier periods and requests arrive split in two deliveries, TEST (the
customers to be scored) and TRAIN; `delivery` names the file of each row.
"""

from __future__ import annotations

# Raw tables and their required columns, in delivered order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "meter_readings": (
        "ACCT_NBR",
        "SUCCESSOR",
        "BS_RATE",
        "MS_METER_NBR",
        "CSS_MS_HS_USE",
        "MEASUREMENT_DATE",
        "delivery",
    ),
    "account_records": (
        "ACCT_NBR",
        "SUCCESSOR",
        "VOLTAGE",
        "CONTRACT_CAPACITY",
        "PARNO",
        "XRHSH",
        "ACCT_CONTROL",
        "ACCT_WGS84_X",
        "ACCT_WGS84_Y",
        "delivery",
    ),
    "supply_periods": (
        "ACCT_NBR",
        "SUCCESSOR",
        "SUPPLIER",
        "SUPPLIER_TO",
        "START_DATE",
        "END_DATE",
        "delivery",
    ),
    "service_requests": (
        "ACCT_NBR",
        "SUCCESSOR",
        "REQUEST_TYPE",
        "COMPL_REQUEST_STATUS",
        "REQUEST_DATE",
        "COMPLETION_DATE",
        "delivery",
    ),
    "theft_cases": (
        "ACCT_NBR",
        "SUCCESSOR",
        "INITIAL_DETECTION_DATE",
        "DETECTION_DATE",
        "HMANAF",
        "NON_REGISTERED_ENERGY",
        "DETECTION_METHOD",
        "DETECTION_PLACE",
    ),
    "scoring_list": ("ACCT_NBR", "SUCCESSOR", "PREDICTION"),
    "power_codes": ("PARNO", "DESCRIPTION"),
    "rate_codes": ("BS_RATE", "DESCRIPTION"),
    "supplier_codes": ("SUPPLIER", "SUPPLIER_NAME"),
    "use_codes": ("XRHSH", "DESCRIPTION"),
}

RAW_TABLES = tuple(RAW_COLUMNS)

# The tables that carry customers (account number and successor).
CUSTOMER_TABLES = (
    "meter_readings",
    "theft_cases",
    "account_records",
    "supply_periods",
    "service_requests",
    "scoring_list",
)

# Values of the delivery column.
TEST_DELIVERY = "TEST"
TRAIN_DELIVERY = "TRAIN"

# Voltage levels, in sort order.
VOLTAGES = ("LOW", "MED")
# Supply phases named in power-code descriptions, in sort order:
# single-phase, three-phase.
PHASES = ("Μονοφασική", "Τριφασική")
# Listed service request types; a blank type is labelled unknown.
REQUEST_TYPES = ("discon", "newCon", "recon", "reprChange", "reprPause", "unknown")
UNKNOWN_REQUEST_TYPE = "unknown"
# Completion status tokens.
STATUS_TRUE = ("compl",)
STATUS_FALSE = ("incompl",)

# English labels of the known theft detection methods (Greek as delivered).
METHOD_LABELS = {
    "ΑΓΝΩΣΤΟΣ": "unknown",
    "Μέσω Καταμέτρησης (ΔΑΚ)": "measurer",
    "Μέσω Λοιπών Εργασιών & Συντήρησης": "maintenance",
    "Μέσω Στοχευμένων Ελέγχων": "spot check",
}
# English labels of the known tampering places; the network label has two
# spaces after its first word, exactly as delivered.
PLACE_LABELS = {
    "ΑΓΝΩΣΤΟ": "unknown",
    "ΑΚΡΟΔΕΚΤΕΣ": "connectors",
    "ΑΠΕΥΘΕΙΑΣ  ΑΠΟ ΤΟ ΔΙΚΤΥΟ": "network",
    "ΚΙΒΩΤΙΟ ΔΟΚΙΜΩΝ": "test box",
    "ΜΗΧΑΝΙΣΜΟΣ ΜΕΤΡΗΣΗΣ": "counter",
}

# Known typos of the TRAIN supply periods, corrected before typing:
# start dates of year 1199 meant as 1999, and a capital supplier letter.
TRAIN_START_DATE_CORRECTIONS = {"1199-11-22": "1999-11-22", "1199-12-08": "1999-12-08"}
TRAIN_SUPPLIER_CORRECTIONS = {"Π": "π"}

# Date that stands in for a missing theft detection date.
DEFAULT_MISSING_DATE = "1985-01-01"

# Published output tables, dimensions first.
DIMENSION_TABLES = ("accounts", "meters", "methods", "places", "powers", "rates", "suppliers", "uses")
FACT_TABLES = (
    "factored_consumptions",
    "factored_locations",
    "factored_powerthefts",
    "factored_records",
    "factored_representations",
    "factored_requests",
    "tests",
)
OUTPUT_TABLES = DIMENSION_TABLES + FACT_TABLES


def _schema(text: str) -> tuple[tuple[str, str], ...]:
    return tuple(tuple(part.split()) for part in text.split(","))


# Column types of the typed inputs.
TYPED_SCHEMAS = {
    "meter_readings": _schema(
        "ACCT_NBR string, SUCCESSOR bigint, BS_RATE string, MS_METER_NBR string,"
        " CSS_MS_HS_USE double, MEASUREMENT_DATE date, delivery string"
    ),
    "account_records": _schema(
        "ACCT_NBR string, SUCCESSOR bigint, VOLTAGE string, CONTRACT_CAPACITY double, PARNO string,"
        " XRHSH string, ACCT_CONTROL string, ACCT_WGS84_X double, ACCT_WGS84_Y double, delivery string"
    ),
    "supply_periods": _schema(
        "ACCT_NBR string, SUCCESSOR bigint, SUPPLIER string, SUPPLIER_TO string, START_DATE date,"
        " END_DATE date, delivery string"
    ),
    "service_requests": _schema(
        "ACCT_NBR string, SUCCESSOR bigint, REQUEST_TYPE string, COMPL_REQUEST_STATUS boolean,"
        " REQUEST_DATE date, COMPLETION_DATE date, delivery string"
    ),
    "theft_cases": _schema(
        "ACCT_NBR string, SUCCESSOR bigint, INITIAL_DETECTION_DATE string, DETECTION_DATE string,"
        " HMANAF date, NON_REGISTERED_ENERGY double, DETECTION_METHOD string, DETECTION_PLACE string"
    ),
    "scoring_list": _schema("ACCT_NBR string, SUCCESSOR bigint, PREDICTION string"),
    "power_codes": _schema("PARNO string, DESCRIPTION string"),
    "rate_codes": _schema("BS_RATE string, DESCRIPTION string"),
    "supplier_codes": _schema("SUPPLIER string, SUPPLIER_NAME string"),
    "use_codes": _schema("XRHSH string, DESCRIPTION string"),
}

# Column types of the published tables.
OUTPUT_SCHEMAS = {
    "accounts": _schema("account_id bigint, ACCT_NBR string"),
    "meters": _schema("meter_id bigint, MS_METER_NBR string"),
    "methods": _schema("method_id bigint, method string, method_eng string"),
    "places": _schema("place_id bigint, place string, place_eng string"),
    "powers": _schema("power_id bigint, phase string, power bigint, description string, power_name string"),
    "rates": _schema("rate_id bigint, rate_name string, rate string"),
    "suppliers": _schema("supplier_id bigint, supplier_name string, supplier string"),
    "uses": _schema("use_id bigint, use_name string, use string"),
    "factored_consumptions": _schema(
        "account_id bigint, successor bigint, rate_id bigint, meter_id bigint, energy double, date date"
    ),
    "factored_locations": _schema("account_id bigint, x double, y double"),
    "factored_powerthefts": _schema(
        "account_id bigint, successor bigint, method_id bigint, place_id bigint, energy double,"
        " date date, confirmdate date"
    ),
    "factored_records": _schema(
        "account_id bigint, successor bigint, voltage string, capacity double, power_id bigint,"
        " use_id bigint, control string, test boolean"
    ),
    "factored_representations": _schema(
        "account_id bigint, successor bigint, supplier_id bigint, next_supplier_id bigint,"
        " startdate date, enddate date"
    ),
    "factored_requests": _schema(
        "account_id bigint, successor bigint, type string, status boolean, startdate date, enddate date"
    ),
    "tests": _schema("account_id bigint, successor bigint"),
}
