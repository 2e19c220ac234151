"""Delivered files: own headers, quoted fields, malformed lines, and the whole job fed from them."""

import datetime as dt
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridform import jobs
from gridform.plans import sql_equivalents as S
from gridform.plans.model import OUTPUT_TABLES, RAW_COLUMNS
from gridform.sources.delimited import content_lines, extract_malformed_lines, extract_rows, read_delimited, split_fields
from gridform.sources.tables import read_published

from .conftest import assert_same, data_dir, duck_over
from .test_golden_csv import EXPECTED, FILES, SINGLE, SPLIT

FILE_SCHEMA = "file_name string, source_table string, delivery string, arrived date, content string"


def plain_fields(line):
    """The fields of a line, character by character."""
    fields, at = [], 0
    while True:
        quoted = re.compile(r'"((?:[^"]|"")*)"(?=\||$)').match(line, at)
        if quoted:
            fields.append(quoted[1].replace('""', '"'))
            at = quoted.end()
        else:
            end = line.find("|", at)
            end = len(line) if end < 0 else end
            fields.append(line[at:end])
            at = end
        if at == len(line):
            return fields
        at += 1


def plain_extracts(files):
    """Rows of each extract and malformed lines, by reading file after file."""
    rows, malformed = {t: [] for t in RAW_COLUMNS}, []
    for f in files:
        if f["content"] is None or f["source_table"] not in RAW_COLUMNS:
            continue
        lines = [x for x in re.split(r"\r?\n", f["content"]) if x]
        header = plain_fields(lines[0]) if lines else []
        needed = [c for c in RAW_COLUMNS[f["source_table"]] if c != "delivery"]
        for line in lines[1:]:
            fields = plain_fields(line)
            if len(fields) != len(header) or not set(needed) <= set(header):
                malformed.append((f["source_table"], f["file_name"], f["arrived"], line))
                continue
            named = {**dict(zip(header[::-1], fields[::-1])), "delivery": f["delivery"]}
            rows[f["source_table"]].append({"file_name": f["file_name"], "arrived": f["arrived"], **{c: named[c] for c in RAW_COLUMNS[f["source_table"]]}})
    return rows, malformed


def write_extracts(rows, folder):
    os.makedirs(folder, exist_ok=True)
    for table, found in rows.items():
        schema = pa.schema([("file_name", pa.string()), ("arrived", pa.date32()), *[(c, pa.string()) for c in RAW_COLUMNS[table]]])
        pq.write_table(pa.Table.from_pylist(found, schema), f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """The delivered files, and the extracts read from them by plain Python."""
    source = data_dir("odd")
    files = pq.read_table(f"{source}/landing_files.parquet").to_pylist()
    rows, malformed = plain_extracts(files)
    folder = str(tmp_path_factory.mktemp("extracts"))
    write_extracts(rows, folder)
    return source, folder, rows, malformed


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a|b", ["a", "b"]),
        ("|a||", ["", "a", "", ""]),
        ('"a|b"|""|c', ["a|b", "", "c"]),
        ('"say ""hi"""|x', ['say "hi"', "x"]),
        ('|"a|b', ["", '"a', "b"]),
        ('5"|"a"b|"', ['5"', '"a"b', '"']),
        ("one", ["one"]),
    ],
)
def test_fields_of_a_line(spark, line, fields):
    assert plain_fields(line) == fields
    assert spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0] == fields


def test_landed_readings(spark, landed, scratch_dir):
    source, folder, rows, malformed = landed
    found = jobs.landed_readings(spark, source, f"{scratch_dir}/quarantine")
    assert found.columns[0] == "file_name"
    assert_same(found.drop("file_name"), duck_over(folder), S.INGEST_METER_READINGS)
    assert {r[0] for r in found.select("file_name").distinct().collect()} <= {r["file_name"] for r in rows["meter_readings"]}
    bad = spark.read.parquet(f"{scratch_dir}/quarantine/malformed_lines").collect()
    wanted = [m for m in malformed if m[0] == "meter_readings"]
    assert Counter(map(tuple, bad)) == Counter(wanted) and wanted
    rejects = spark.read.parquet(f"{scratch_dir}/quarantine/rejects")
    assert rejects.where("file_name IS NULL").isEmpty()
    assert_same(rejects.drop("file_name"), duck_over(folder), S.READING_REJECTS)


def test_whole_job_from_delivered_files(spark, landed, scratch_dir):
    source, folder, _, malformed = landed
    manifest = jobs.normalize_landed_files(spark, source, f"{scratch_dir}/out")
    assert_same(manifest, duck_over(folder), S.PUBLISHED_ROW_COUNTS)
    published = read_published(spark, f"{scratch_dir}/out")
    assert_same(published["factored_consumptions"], duck_over(folder), S.FACT_CONSUMPTIONS)
    assert Counter(map(tuple, published["malformed_lines"].collect())) == Counter(malformed)


def test_rejects_by_day(spark, landed, scratch_dir):
    source, _, rows, malformed = landed
    wanted = Counter((day, table, None) for table, _, day, _ in malformed)
    for day in {r["arrived"] for found in rows.values() for r in found}:
        folder = f"{scratch_dir}/{day}"
        write_extracts({t: [r for r in found if r["arrived"] == day] for t, found in rows.items()}, folder)
        con = duck_over(folder)
        wanted.update((day, r[0], r[1]) for r in con.sql(f"SELECT source_table, column_name FROM ({S.INGEST_REJECTS})").fetchall())
    found = jobs.rejects_by_day(spark, source).collect()
    assert {tuple(r)[:3]: r["rows"] for r in found} == dict(wanted)
    assert len(found) == len(wanted)


def test_order_of_columns_and_split_change_nothing(spark):
    day = dt.date(2022, 1, 3)
    # Made-up codes: one file; then the same rows in two, with other headers and line ends.
    one = [("a", "use_codes", "ALL", day, 'XRHSH|DESCRIPTION\n1|"a|b"\n1|"a|b"\n2|x|y\n3|\n')]
    two = [
        ("b", "use_codes", "ALL", day, 'DESCRIPTION|BATCH|XRHSH\r\n"a|b"|7|1\r\n\r\n"a|b"|7|1'),
        ("c", "use_codes", "ALL", day, 'XRHSH|DESCRIPTION\n2|x|y\n"3"|""'),
        ("d", "use_codes", "ALL", day, "XRHSH\n4\n"),
        ("e", "use_codes", "ALL", day, None),
        ("f", "use_codes", "ALL", day, "\n"),
        ("g", "other", "ALL", day, "XRHSH|DESCRIPTION\n5|x\n"),
    ]
    results = []
    for files in (one, two):
        lines = content_lines(spark.createDataFrame(files, FILE_SCHEMA))
        results.append(sorted(map(tuple, extract_rows(lines, "use_codes").select("XRHSH", "DESCRIPTION").collect())))
        bad = sorted(r["line"] for r in extract_malformed_lines(lines).collect())
        assert bad == (["2|x|y"] if files is one else ["2|x|y", "4"])
    assert results[0] == results[1] == [("1", "a|b"), ("1", "a|b"), ("3", "")]


def test_whole_job_from_file_pairs(spark, scratch_dir):
    for name, text in FILES.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    paths = {t: {part: f"{scratch_dir}/{stem}_{part}.csv" for part in ("TEST", "TRAIN")} for t, stem in SPLIT.items()}
    paths |= {t: {"ALL": f"{scratch_dir}/{name}"} for t, name in SINGLE.items()}
    jobs.normalize_file_pairs(spark, paths, f"{scratch_dir}/out")
    published = read_published(spark, f"{scratch_dir}/out")
    for name in OUTPUT_TABLES:
        assert sorted(map(tuple, published[name].collect()), key=str) == sorted(EXPECTED[name], key=str), name


def test_large_files_are_read_in_parts(spark, scratch_dir):
    # Made-up codes in two files with different headers, read in parts of a kilobyte.
    wanted = []
    for name, header in (("a", "XRHSH|DESCRIPTION"), ("b", "DESCRIPTION|MORE|XRHSH")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as f:
            f.write(f"{header}\n")
            for i in range(500):
                row = {"XRHSH": f"{name}{i}", "DESCRIPTION": f"text {i}", "MORE": "m"}
                f.write("|".join(row[c] for c in header.split("|")) + "\n")
                wanted.append((row["XRHSH"], row["DESCRIPTION"]))
    for key, value in (("spark.sql.files.maxPartitionBytes", "1000"), ("spark.sql.files.openCostInBytes", "1")):
        spark.conf.set(key, value)
    try:
        assert sorted(map(tuple, read_delimited(spark, scratch_dir).collect())) == sorted(wanted)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
