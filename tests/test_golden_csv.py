"""A small invented data set, delivered as pipe-separated files, through the whole job.

Every value below is made up for the test. It plants a repeated reading, a
missing meter and power code, unknown and unused codes, a bad voltage, the
TRAIN typos, a blank request type, a missing detection date and one row for
each way a fact row can be dropped. Expected tables are written out by hand.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridform.plans.job import normalize
from gridform.sources.extracts import read_delimited

FILES = {
    "Consumptions_TEST.csv": """ACCT_NBR|SUCCESSOR|BS_RATE|MS_METER_NBR|CSS_MS_HS_USE|MEASUREMENT_DATE
A3|1|G2|M9|50|2021-03-01
""",
    "Consumptions_TRAIN.csv": """ACCT_NBR|SUCCESSOR|BS_RATE|MS_METER_NBR|CSS_MS_HS_USE|MEASUREMENT_DATE
A1|1|G1|M10|120|2020-01-15
A1|1|G1|M10|120|2020-01-15
A1|2|GX||80|2020-05-15
""",
    "Records_TEST.csv": """ACCT_NBR|SUCCESSOR|VOLTAGE|CONTRACT_CAPACITY|PARNO|XRHSH|ACCT_CONTROL|ACCT_WGS84_X|ACCT_WGS84_Y
A3|1|MED|250|P3|10|N|22.94|40.64
""",
    "Records_TRAIN.csv": """ACCT_NBR|SUCCESSOR|VOLTAGE|CONTRACT_CAPACITY|PARNO|XRHSH|ACCT_CONTROL|ACCT_WGS84_X|ACCT_WGS84_Y
A1|1|LOW|8|P1|2|N|23.72|37.98
A1|2|LOW|8|P2|*|Y|23.72|37.98
A2|1|HIGH|12||2|N|21.73|38.24
""",
    "Representations_TEST.csv": """ACCT_NBR|SUCCESSOR|SUPPLIER|SUPPLIER_TO|START_DATE|END_DATE
A3|1|κ||2019-01-01|
""",
    "Representations_TRAIN.csv": """ACCT_NBR|SUCCESSOR|SUPPLIER|SUPPLIER_TO|START_DATE|END_DATE
A1|1|Π|α|1199-11-22|2018-06-30
A2|1||α|2017-01-01|2017-12-31
""",
    "Requests_TEST.csv": """ACCT_NBR|SUCCESSOR|REQUEST_TYPE|COMPL_REQUEST_STATUS|REQUEST_DATE|COMPLETION_DATE
A3|1||incompl|2021-02-01|
""",
    "Requests_TRAIN.csv": """ACCT_NBR|SUCCESSOR|REQUEST_TYPE|COMPL_REQUEST_STATUS|REQUEST_DATE|COMPLETION_DATE
A4|1|newCon|compl|2014-03-01|2014-03-10
""",
    "PowerThefts_TRAIN.csv": """ACCT_NBR|SUCCESSOR|INITIAL_DETECTION_DATE|DETECTION_DATE|HMANAF|NON_REGISTERED_ENERGY|DETECTION_METHOD|DETECTION_PLACE
A1|1|5/6/14|04072014|2014-07-10|900|ΑΓΝΩΣΤΟΣ|ΑΚΡΟΔΕΚΤΕΣ
A2|1||03.04.2012|2012-04-05|300|Μέσω Στοχευμένων Ελέγχων|ΑΛΛΟ
A5|1|01/02/2010|02-03-2011|2011-03-05|10||ΑΚΡΟΔΕΚΤΕΣ
A5|2|01/02/2010|02-03-2011|2011-03-05|20|ΑΓΝΩΣΤΟΣ|
""",
    "Successors_TEST.csv": """ACCT_NBR|SUCCESSOR|PREDICTION
A3|1|
""",
    "PARNO.csv": """PARNO|DESCRIPTION
P1|Μονοφασική 8 kVA
P2|Τριφασική παροχή
P3|Άλλη
P9|Τριφασική 25 kVA
""",
    "BS_RATE.csv": """BS_RATE|DESCRIPTION
G1|Household
G2|Business
G9|Unused
""",
    "SUPPLIER.csv": """SUPPLIER|SUPPLIER_NAME
α|Zeta Power
π|Alpha Energy
ω|Unused
""",
    "XRHSH.csv": """XRHSH|DESCRIPTION
*|Unknown
10|Shop
2|Home
5|Unused
""",
}

SPLIT = {
    "meter_readings": "Consumptions",
    "account_records": "Records",
    "supply_periods": "Representations",
    "service_requests": "Requests",
}
SINGLE = {
    "theft_cases": "PowerThefts_TRAIN.csv",
    "scoring_list": "Successors_TEST.csv",
    "power_codes": "PARNO.csv",
    "rate_codes": "BS_RATE.csv",
    "supplier_codes": "SUPPLIER.csv",
    "use_codes": "XRHSH.csv",
}


def d(text):
    return dt.date.fromisoformat(text) if text else None


EXPECTED = {
    "accounts": [(0, "A1"), (1, "A2"), (2, "A3"), (3, "A4"), (4, "A5")],
    "meters": [(0, "M10"), (1, "M9"), (2, None)],
    "methods": [(0, "ΑΓΝΩΣΤΟΣ", "unknown"), (1, "Μέσω Στοχευμένων Ελέγχων", "spot check")],
    "places": [(0, "ΑΚΡΟΔΕΚΤΕΣ", "connectors"), (1, "ΑΛΛΟ", None)],
    "powers": [
        (0, None, None, None, None),
        (1, "Μονοφασική", 8, "Μονοφασική 8 kVA", "P1"),
        (2, "Τριφασική", None, "Τριφασική παροχή", "P2"),
        (3, None, None, "Άλλη", "P3"),
    ],
    "rates": [(0, None, "GX"), (1, "Business", "G2"), (2, "Household", "G1")],
    "suppliers": [(0, None, "κ"), (1, "Alpha Energy", "π"), (2, "Zeta Power", "α")],
    "uses": [(0, "Unknown", "*"), (1, "Shop", "10"), (2, "Home", "2")],
    "factored_consumptions": [
        (0, 1, 2, 0, 120.0, d("2020-01-15")),
        (0, 1, 2, 0, 120.0, d("2020-01-15")),
        (0, 2, 0, 2, 80.0, d("2020-05-15")),
        (2, 1, 1, 1, 50.0, d("2021-03-01")),
    ],
    "factored_locations": [(0, 23.72, 37.98), (1, 21.73, 38.24), (2, 22.94, 40.64)],
    "factored_powerthefts": [
        (0, 1, 0, 0, 900.0, d("2014-06-05"), d("2014-07-04")),
        (1, 1, 1, 1, 300.0, d("1985-01-01"), d("2012-04-03")),
    ],
    "factored_records": [
        (0, 1, "LOW", 8.0, 1, 2, "N", False),
        (0, 2, "LOW", 8.0, 2, 0, "Y", False),
        (1, 1, None, 12.0, 0, 2, "N", False),
        (2, 1, "MED", 250.0, 3, 1, "N", True),
    ],
    "factored_representations": [
        (0, 1, 1, 2, d("1999-11-22"), d("2018-06-30")),
        (2, 1, 0, None, d("2019-01-01"), None),
    ],
    "factored_requests": [
        (2, 1, "unknown", False, d("2021-02-01"), None),
        (3, 1, "newCon", True, d("2014-03-01"), d("2014-03-10")),
    ],
    "tests": [(2, 1)],
}


def load_golden(spark, folder):
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    raw = {}
    for table, stem in SPLIT.items():
        parts = [
            read_delimited(spark, os.path.join(folder, f"{stem}_{part}.csv"), table=table).withColumn(
                "delivery", F.lit(part)
            )
            for part in ("TEST", "TRAIN")
        ]
        raw[table] = parts[0].unionByName(parts[1])
    for table, name in SINGLE.items():
        raw[table] = read_delimited(spark, os.path.join(folder, name), table=table)
    return raw


def test_golden_tables(spark, scratch_dir):
    job = normalize(load_golden(spark, scratch_dir))
    for name, expected in EXPECTED.items():
        got = sorted((tuple(r) for r in job.tables[name].collect()), key=str)
        assert got == sorted(expected, key=str), name


def test_delimited_reader_tokens_and_columns(spark, scratch_dir):
    import pytest

    from gridform.operators.columns import MissingColumnsError

    path = os.path.join(scratch_dir, "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Invented rows: a quoted pipe, a doubled quote, an empty field and a missing-value token.
        f.write('DESCRIPTION|XRHSH\n"a|b"|011\n"say ""hi"""|*\n|NA\n')
    rows = read_delimited(spark, path, ["XRHSH", "DESCRIPTION"], null_values=["NA"]).collect()
    assert {tuple(r) for r in rows} == {("011", "a|b"), ("*", 'say "hi"'), (None, None)} and len(rows) == 3
    kept = read_delimited(spark, path, ["XRHSH"]).collect()
    assert sorted(r[0] for r in kept) == ["*", "011", "NA"]
    with pytest.raises(MissingColumnsError):
        read_delimited(spark, path, ["PARNO"])


def test_each_file_is_read_by_its_own_header(spark, scratch_dir):
    for name, text in (("a", "XRHSH|DESCRIPTION\n010|home\n011|shop\n"), ("b", "DESCRIPTION|XRHSH\nfarm|020\nfarm|020|\n")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as f:
            f.write(text)
    rows = read_delimited(spark, scratch_dir, ["XRHSH", "DESCRIPTION"]).collect()
    assert sorted(map(tuple, rows)) == [("010", "home"), ("011", "shop"), ("020", "farm")]
