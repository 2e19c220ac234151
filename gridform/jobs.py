"""Ready-made jobs over a folder of raw extracts.

Every function here takes a session and the folder holding the ten raw
extracts (`<folder>/<table>.parquet`) and returns a DataFrame. They are the
entry points a scheduler or notebook calls; the work itself lives in
`gridform.plans` and `gridform.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.values import blank_to_null
from .plans import checks as K
from .plans import conform as C
from .plans import dimensions as D
from .plans import energy as E
from .plans import facts as X
from .plans import model
from .plans import positions as P
from .plans import scoring as R
from .plans.positions import POSITIONAL_PATCH_DATE, POSITIONAL_PATCH_ROW
from .plans.ingest import all_rejects, corrected_supply_periods, ingest, ingest_all
from .plans.job import conform_all, normalize, normalize_and_publish
from .session import scratch_path
from .sources.arrow_ipc import round_trip
from .sources.delimited import content_lines, extract_malformed_lines, extract_rows, file_lines, land_extracts
from .sources.extracts import read_extracts
from .sources.tables import read_published


def _raw(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    return read_extracts(spark, source_dir, tables or None)


def _typed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return ingest(_raw(spark, source_dir, table)[table], table).rows


# Typed inputs -----------------------------------------------------------------


def typed_meter_readings(spark, source_dir):
    return _typed(spark, source_dir, "meter_readings")


def typed_account_records(spark, source_dir):
    return _typed(spark, source_dir, "account_records")


def typed_supply_periods(spark, source_dir):
    return _typed(spark, source_dir, "supply_periods")


def typed_service_requests(spark, source_dir):
    return _typed(spark, source_dir, "service_requests")


def typed_theft_cases(spark, source_dir):
    return _typed(spark, source_dir, "theft_cases")


def typed_scoring_list(spark, source_dir):
    return _typed(spark, source_dir, "scoring_list")


def typed_power_codes(spark, source_dir):
    return _typed(spark, source_dir, "power_codes")


def typed_rate_codes(spark, source_dir):
    return _typed(spark, source_dir, "rate_codes")


def typed_supplier_codes(spark, source_dir):
    return _typed(spark, source_dir, "supplier_codes")


def typed_use_codes(spark, source_dir):
    return _typed(spark, source_dir, "use_codes")


def quarantined_dates(spark, source_dir):
    """Every raw row quarantined for an unreadable date, per failing column."""
    tables = ("meter_readings", "supply_periods", "service_requests", "theft_cases")
    return all_rejects(ingest_all(_raw(spark, source_dir, *tables)))


def detection_date_repairs(spark, source_dir):
    """Each distinct free-form detection date with its parsed value or rejection."""
    return C.mixed_date_values(_raw(spark, source_dir, "theft_cases")["theft_cases"])


# Conformed tables -------------------------------------------------------------


def conformed_readings(spark, source_dir):
    return C.conform_readings(typed_meter_readings(spark, source_dir))


def conformed_records(spark, source_dir):
    return C.conform_records(typed_account_records(spark, source_dir))


def conformed_supply_periods(spark, source_dir):
    return C.conform_supply_periods(typed_supply_periods(spark, source_dir))


def conformed_requests(spark, source_dir):
    return C.conform_requests(typed_service_requests(spark, source_dir))


def conformed_thefts(spark, source_dir):
    return C.conform_thefts(typed_theft_cases(spark, source_dir))


def conformed_powers(spark, source_dir):
    return C.conform_powers(typed_power_codes(spark, source_dir))


def conformed_rates(spark, source_dir):
    return C.conform_rates(typed_rate_codes(spark, source_dir))


def conformed_suppliers(spark, source_dir):
    return C.conform_suppliers(typed_supplier_codes(spark, source_dir))


def conformed_uses(spark, source_dir):
    return C.conform_uses(typed_use_codes(spark, source_dir))


def conformed_tests(spark, source_dir):
    return C.conform_tests(typed_scoring_list(spark, source_dir))


# Dimensions -------------------------------------------------------------------


def accounts(spark, source_dir):
    return D.accounts_dimension(_raw(spark, source_dir, *model.CUSTOMER_TABLES)).table


def meters(spark, source_dir):
    return D.meters_dimension(_raw(spark, source_dir, "meter_readings")).table


def methods(spark, source_dir):
    return D.methods_dimension(_raw(spark, source_dir, "theft_cases")).table


def places(spark, source_dir):
    return D.places_dimension(_raw(spark, source_dir, "theft_cases")).table


def powers(spark, source_dir):
    return D.powers_dimension(_raw(spark, source_dir, "account_records", "power_codes")).table


def rates(spark, source_dir):
    return D.rates_dimension(_raw(spark, source_dir, "meter_readings", "rate_codes")).table


def suppliers(spark, source_dir):
    return D.suppliers_dimension(_raw(spark, source_dir, "supply_periods", "supplier_codes")).table


def uses(spark, source_dir):
    return D.uses_dimension(_raw(spark, source_dir, "account_records", "use_codes")).table


# Facts ------------------------------------------------------------------------


def _customer_raw(spark, source_dir, *more):
    return _raw(spark, source_dir, *dict.fromkeys((*model.CUSTOMER_TABLES, *more)))


def consumption_facts(spark, source_dir):
    raw = _customer_raw(spark, source_dir, "rate_codes")
    readings = C.conform_readings(ingest(raw["meter_readings"], "meter_readings").rows)
    d = D.build_dimensions(raw, ["accounts", "meters", "rates"])
    return X.factor_consumptions(readings, d["accounts"], d["meters"], d["rates"])


def readings_with_ids(spark, source_dir):
    """Readings with ids, the accounts taken from the readings alone."""
    raw = _raw(spark, source_dir, "meter_readings", "rate_codes")
    readings = C.conform_readings(ingest(raw["meter_readings"], "meter_readings").rows)
    accounts_dim = D.accounts_dimension(raw, tables=("meter_readings",))
    return X.factor_consumptions(readings, accounts_dim, D.meters_dimension(raw), D.rates_dimension(raw))


def theft_facts(spark, source_dir):
    raw = _customer_raw(spark, source_dir)
    thefts = C.conform_thefts(ingest(raw["theft_cases"], "theft_cases").rows)
    d = D.build_dimensions(raw, ["accounts", "methods", "places"])
    return X.factor_powerthefts(thefts, d["accounts"], d["methods"], d["places"])


def _records_and_locations(spark, source_dir, persist):
    raw = _customer_raw(spark, source_dir, "power_codes", "use_codes")
    records = C.conform_records(ingest(raw["account_records"], "account_records").rows)
    d = D.build_dimensions(raw, ["accounts", "powers", "uses"])
    return X.factor_records_and_locations(records, d["accounts"], d["powers"], d["uses"], persist)


def records_and_locations_facts(spark, source_dir):
    return _records_and_locations(spark, source_dir, persist=False)


def location_facts(spark, source_dir):
    return X.factor_locations(_records_and_locations(spark, source_dir, persist=False))


def record_facts(spark, source_dir):
    return X.factor_records(_records_and_locations(spark, source_dir, persist=False))


def representation_facts(spark, source_dir):
    raw = _customer_raw(spark, source_dir, "supplier_codes")
    periods = C.conform_supply_periods(ingest(raw["supply_periods"], "supply_periods").rows)
    d = D.build_dimensions(raw, ["accounts", "suppliers"])
    return X.factor_representations(periods, d["accounts"], d["suppliers"])


def request_facts(spark, source_dir):
    raw = _customer_raw(spark, source_dir)
    requests = C.conform_requests(ingest(raw["service_requests"], "service_requests").rows)
    return X.factor_requests(requests, D.accounts_dimension(raw))


def scoring_facts(spark, source_dir):
    raw = _customer_raw(spark, source_dir)
    tests = C.conform_tests(ingest(raw["scoring_list"], "scoring_list").rows)
    return X.factor_tests(tests, D.accounts_dimension(raw))


# Whole job --------------------------------------------------------------------


def normalize_folder(spark, source_dir, out_dir=None, missing_date=model.DEFAULT_MISSING_DATE):
    """Run the whole job over a folder and publish the fifteen tables.

    Without `out_dir` the tables go to a fresh folder under the session's
    checkpoint folder. Returns the manifest `table_name, rows`.
    """
    out_dir = out_dir or scratch_path(spark, "published")
    return normalize_and_publish(spark, _raw(spark, source_dir), out_dir, missing_date, inputs=[source_dir])


def published_tables(spark, source_dir, missing_date=model.DEFAULT_MISSING_DATE):
    """The fifteen output tables of the whole job, as plans (nothing written)."""
    return normalize(_raw(spark, source_dir), missing_date).tables


def arrow_round_trip(spark, source_dir, folder=None):
    """Publish the fifteen tables, export them as Arrow IPC files and read them back.

    Returns `table_name, rows, same`.
    """
    published = scratch_path(spark, "published")
    normalize_folder(spark, source_dir, published)
    tables = read_published(spark, published)
    folder = folder or scratch_path(spark, "arrow")
    return round_trip({name: tables[name] for name in model.OUTPUT_TABLES}, folder)


# Files as delivered -----------------------------------------------------------


def _landed_lines(spark, source_dir, *tables):
    """The lines of the delivered files, which `landing_files` holds with their whole text."""
    files = spark.read.parquet(f"{source_dir}/landing_files.parquet")
    return content_lines(files.where(F.col("source_table").isin(list(tables or model.RAW_TABLES))))


def landed_readings(spark, source_dir, quarantine_dir=None):
    """Meter readings from their delivered files, typed, each with the name of its file.

    Lines that don't fit their file's header and rows with unreadable dates are written to
    `<quarantine_dir>/malformed_lines` and `<quarantine_dir>/rejects`, with the name of
    their file; without `quarantine_dir`, to a fresh folder under the session's checkpoint
    folder.
    """
    table = "meter_readings"
    lines = _landed_lines(spark, source_dir, table)
    ingested = ingest(extract_rows(lines, table), table, keep=("file_name",))
    folder = quarantine_dir or scratch_path(spark, "quarantine")
    extract_malformed_lines(lines).write.parquet(f"{folder}/malformed_lines")
    ingested.rejects.write.parquet(f"{folder}/rejects")
    return ingested.rows


def _normalize_lines(spark, lines, out_dir, missing_date):
    landed = land_extracts(lines, scratch_path(spark, "landed"))
    malformed = {"malformed_lines": spark.read.parquet(f"{landed}/malformed_lines.parquet")}
    return normalize_and_publish(
        spark,
        read_extracts(spark, landed),
        out_dir or scratch_path(spark, "published"),
        missing_date,
        inputs=[landed],
        quarantined=malformed,
    )


def normalize_landed_files(spark, source_dir, out_dir=None, missing_date=model.DEFAULT_MISSING_DATE):
    """Run the whole job over delivered files and publish the fifteen tables.

    The files are parsed once, to raw extracts under the checkpoint folder. Malformed
    lines and rows with unreadable dates are published beside the tables. Returns the
    manifest `table_name, rows`.
    """
    return _normalize_lines(spark, _landed_lines(spark, source_dir), out_dir, missing_date)


def normalize_file_pairs(spark, paths, out_dir=None, missing_date=model.DEFAULT_MISSING_DATE, encoding="UTF-8"):
    """Run the whole job over delimited files in storage, delivered in pairs or alone.

    `paths` maps each of the ten extracts to the files of its deliveries, such as
    `{"meter_readings": {"TEST": "in/readings_test.csv", "TRAIN": "in/readings_train.csv"}}`.
    A path may also be a folder or a pattern. Each file is read by its own header, and
    columns that only one delivery has are ignored. Returns the manifest `table_name, rows`.
    """
    parts = [file_lines(spark, path, table, delivery, encoding=encoding) for table, files in paths.items() for delivery, path in files.items()]
    return _normalize_lines(spark, K.union_all(parts), out_dir, missing_date)


def rejects_by_day(spark, source_dir):
    """Quarantined rows of each day, extract and column: `arrived, source_table, column_name, rows`.

    A row counts under every date column that cannot be read. A malformed line counts once,
    with a NULL column.
    """
    parts = []
    for table in ("meter_readings", "supply_periods", "service_requests", "theft_cases"):
        raw = extract_rows(_landed_lines(spark, source_dir, table), table)
        parts.append(ingest(raw, table, keep=("arrived",)).rejects.select("arrived", "source_table", "column_name"))
    malformed = extract_malformed_lines(_landed_lines(spark, source_dir))
    parts.append(malformed.select("arrived", "source_table", F.lit(None).cast("string").alias("column_name")))
    return K.union_all(parts).groupBy("arrived", "source_table", "column_name").agg(F.count("*").alias("rows"))


# Energy -----------------------------------------------------------------------


def supplier_monthly_energy(spark, source_dir):
    """Readings and energy of each month, credited to the supplier in charge on the day."""
    return E.supplier_monthly_energy(conformed_readings(spark, source_dir), conformed_supply_periods(spark, source_dir))


def customer_monthly_energy(spark, source_dir):
    """Energy used by each customer in each calendar month."""
    return E.customer_monthly_energy(conformed_readings(spark, source_dir))


def peer_energy_comparison(spark, source_dir):
    """Each customer's daily energy beside the median of customers of the same use and power code."""
    return E.peer_energy_comparison(conformed_readings(spark, source_dir), conformed_records(spark, source_dir))


# Data-quality reports ---------------------------------------------------------


def split_disagreement_rows(spark, source_dir):
    raw = _raw(spark, source_dir, "meter_readings", "supply_periods", "service_requests", "account_records")
    typed = {t: ingest(raw[t], t).rows for t in ("meter_readings", "supply_periods", "service_requests")}
    records = C.conform_records(ingest(raw["account_records"], "account_records").rows)
    return K.split_disagreements(typed, records)


def orphan_customers(spark, source_dir):
    ing = ingest_all(_raw(spark, source_dir, *model.CUSTOMER_TABLES))
    sources = {
        "readings": C.conform_readings(ing["meter_readings"].rows),
        "thefts": C.conform_thefts(ing["theft_cases"].rows),
        "supply_periods": C.conform_supply_periods(ing["supply_periods"].rows),
        "requests": C.conform_requests(ing["service_requests"].rows),
        "tests": C.conform_tests(ing["scoring_list"].rows),
    }
    return K.orphan_customer_keys(sources, C.conform_records(ing["account_records"].rows))


def ranked_power_codes(spark, source_dir):
    return K.power_code_rank(conformed_powers(spark, source_dir))


def duplicate_record_keys(spark, source_dir):
    return K.duplicate_record_keys(conformed_records(spark, source_dir))


def duplicate_location_accounts(spark, source_dir):
    return K.duplicate_location_accounts(location_facts(spark, source_dir))


def undescribed_codes(spark, source_dir):
    raw = _raw(spark, source_dir)
    return K.undescribed_codes(D.build_dimensions(raw, ["suppliers", "rates", "powers", "uses"]))


def typed_input_profiles(spark, source_dir):
    ing = ingest_all(_raw(spark, source_dir))
    return K.profiles({t: ing[t].rows for t in model.RAW_TABLES})


def output_profiles(spark, source_dir):
    tables = published_tables(spark, source_dir)
    return K.profiles({t: tables[t] for t in model.OUTPUT_TABLES})


def typed_input_distincts(spark, source_dir):
    ing = ingest_all(_raw(spark, source_dir))
    return K.approx_distincts({t: ing[t].rows for t in model.RAW_TABLES})


def dimension_size_estimates(spark, source_dir):
    """Estimated member counts of the eight dimensions, before ids are assigned."""
    raw = _raw(spark, source_dir)
    ing = ingest_all(raw)

    def keys(table, column, name):
        return raw[table].select(blank_to_null(column).alias(name))

    periods = corrected_supply_periods(raw["supply_periods"])
    accounts_keys = K.union_all([keys(t, "ACCT_NBR", "k") for t in model.CUSTOMER_TABLES])
    supplier_keys = periods.select(blank_to_null("SUPPLIER").alias("k")).unionByName(
        periods.select(blank_to_null("SUPPLIER_TO").alias("k"))
    )
    estimates = [
        ("accounts", K.approx_members(accounts_keys, "k")),
        ("meters", K.approx_members(keys("meter_readings", "MS_METER_NBR", "k"), "k")),
        ("methods", K.approx_members(keys("theft_cases", "DETECTION_METHOD", "k"), "k", keep_null=False)),
        ("places", K.approx_members(keys("theft_cases", "DETECTION_PLACE", "k"), "k", keep_null=False)),
        (
            "powers",
            K.approx_members(
                keys("account_records", "PARNO", "k"), "k", lookup=ing["power_codes"].rows, lookup_key="PARNO"
            ),
        ),
        (
            "rates",
            K.approx_members(
                keys("meter_readings", "BS_RATE", "k"), "k", lookup=ing["rate_codes"].rows, lookup_key="BS_RATE"
            ),
        ),
        (
            "suppliers",
            K.approx_members(
                supplier_keys, "k", keep_null=False, lookup=ing["supplier_codes"].rows, lookup_key="SUPPLIER"
            ),
        ),
        (
            "uses",
            K.approx_members(
                keys("account_records", "XRHSH", "k"), "k", lookup=ing["use_codes"].rows, lookup_key="XRHSH"
            ),
        ),
    ]
    return K.union_all(
        [est.select(F.lit(name).alias("dimension"), F.col("approx_members").cast("double")) for name, est in estimates]
    )


def fact_row_balances(spark, source_dir):
    job = normalize(_raw(spark, source_dir))
    c, d, t = job.conformed, job.dimensions, job.tables
    return K.union_all(
        [
            K.row_balance(
                "factored_consumptions",
                c["readings"],
                t["factored_consumptions"],
                [("ACCT_NBR", d["accounts"]), ("MS_METER_NBR", d["meters"]), ("rate", d["rates"])],
            ),
            K.row_balance(
                "factored_powerthefts",
                c["thefts"],
                t["factored_powerthefts"],
                [("ACCT_NBR", d["accounts"]), ("method", d["methods"]), ("place", d["places"])],
            ),
            K.row_balance(
                "factored_records",
                c["records"],
                t["factored_records"],
                [("ACCT_NBR", d["accounts"]), ("power_name", d["powers"]), ("use", d["uses"])],
            ),
            K.row_balance(
                "factored_representations",
                c["supply_periods"],
                t["factored_representations"],
                [("ACCT_NBR", d["accounts"]), ("supplier", d["suppliers"])],
            ),
            K.row_balance(
                "factored_requests", c["requests"], t["factored_requests"], [("ACCT_NBR", d["accounts"])]
            ),
            K.row_balance("tests", c["tests"], t["tests"], []),
        ]
    )


def repeated_codes(spark, source_dir):
    ing = ingest_all(_raw(spark, source_dir, "power_codes", "rate_codes", "supplier_codes", "use_codes"))
    return K.repeated_lookup_codes(
        {
            "power_codes": (ing["power_codes"].rows, "PARNO", "DESCRIPTION"),
            "rate_codes": (ing["rate_codes"].rows, "BS_RATE", "DESCRIPTION"),
            "supplier_codes": (ing["supplier_codes"].rows, "SUPPLIER", "SUPPLIER_NAME"),
            "use_codes": (ing["use_codes"].rows, "XRHSH", "DESCRIPTION"),
        }
    )


def unlisted_values(spark, source_dir):
    raw = _raw(spark, source_dir, "account_records", "service_requests")
    return K.values_outside_lists(
        [
            ("account_records", "VOLTAGE", raw["account_records"], model.VOLTAGES),
            (
                "service_requests",
                "COMPL_REQUEST_STATUS",
                raw["service_requests"],
                model.STATUS_TRUE + model.STATUS_FALSE,
            ),
            ("service_requests", "REQUEST_TYPE", raw["service_requests"], model.REQUEST_TYPES),
        ]
    )


def reversed_dates(spark, source_dir):
    return K.reversed_date_pairs(
        {
            "requests": conformed_requests(spark, source_dir),
            "supply_periods": conformed_supply_periods(spark, source_dir),
        }
    )


def patched_requests(spark, source_dir):
    """Requests with every reversed completion date set to its request date by keyed patches."""
    typed = typed_service_requests(spark, source_dir)
    patches = K.reversed_request_patches(C.conform_requests(typed))
    return C.conform_requests(typed, patches)


def denormalized_consumptions(spark, source_dir):
    raw = _customer_raw(spark, source_dir, "rate_codes")
    readings = C.conform_readings(ingest(raw["meter_readings"], "meter_readings").rows)
    d = D.build_dimensions(raw, ["accounts", "meters", "rates"])
    a, m, r = d["accounts"], d["meters"], d["rates"]
    return K.denormalize_consumptions(X.factor_consumptions(readings, a, m, r), a, m, r)


# Scoring and positional correction --------------------------------------------


def _scoring_inputs(spark, source_dir):
    raw = _raw(spark, source_dir)
    ing = ingest_all(raw)
    conformed = conform_all(ing)
    accounts_dim = D.accounts_dimension(raw)
    return raw, conformed, accounts_dim


def theft_scores(spark, source_dir):
    """Theft risk score per customer to be scored: `account_id, successor, score`."""
    raw, conformed, accounts_dim = _scoring_inputs(spark, source_dir)
    tests = conformed["tests"]
    ids = accounts_dim.table
    scored = tests.join(ids, tests["ACCT_NBR"].eqNullSafe(ids["ACCT_NBR"]), "left").select(
        "account_id", tests["ACCT_NBR"], "successor"
    )
    return R.theft_risk_scores(conformed, raw["theft_cases"], scored)


def theft_holdout_auc(spark, source_dir):
    """Held-out area under the ROC curve of the theft model: `metric, value`."""
    raw, conformed, accounts_dim = _scoring_inputs(spark, source_dir)
    auc = R.holdout_auc(conformed, raw["theft_cases"], accounts_dim.table)
    return spark.createDataFrame([("holdout_auc", auc)], "metric string, value double")


def positionally_patched_requests(
    spark, source_dir, position=POSITIONAL_PATCH_ROW, new_completion=POSITIONAL_PATCH_DATE
):
    """Requests after overwriting the completion date of the TRAIN row at `position`."""
    raw = read_extracts(spark, source_dir, ["service_requests"], spread_small=False)["service_requests"]
    patched = P.patch_at_position(raw, position, "COMPLETION_DATE", new_completion)
    return C.conform_requests(ingest(patched, "service_requests").rows)
