"""The whole normalization job: ten raw extracts in, fifteen tables out.

    raw text tables
      -> ingest: check columns, type values, TRAIN corrections, quarantine bad dates
      -> conform: model names, category lists, blank labels, theft date repair
      -> dimensions: members from the raw rows, described, densely numbered
      -> facts: natural keys swapped for ids
      -> publish: all fifteen tables as one run, plus the rejects

Dimensions are materialized once (their ids need it) and then reused by
every fact table, so each fact is one pass over its input plus joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import require_columns
from ..operators.keys import Dimension
from ..operators.quality import union_all
from ..sources.extracts import read_text_table
from ..sources.tables import current_manifest, is_published, publish_tables, published_inputs
from . import conform as C
from . import facts as X
from . import model
from .dimensions import all_dimensions
from .ingest import Ingested, all_rejects, ingest_all


class UnreadableDatesError(ValueError):
    """Raised in strict mode when some date of the inputs cannot be read."""


@dataclass
class Normalized:
    """Everything the job derives, before anything is written."""

    ingested: dict[str, Ingested]
    conformed: dict[str, DataFrame]
    dimensions: dict[str, Dimension]
    tables: dict[str, DataFrame]
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop cached intermediates once the tables have been written."""
        for df in self.cached:
            df.unpersist()

    @property
    def rejects(self) -> DataFrame:
        return all_rejects(self.ingested)


def conform_all(
    ingested: Mapping[str, Ingested],
    missing_date: str = model.DEFAULT_MISSING_DATE,
    request_patches: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The conformed table of every extract."""
    return {
        "readings": C.conform_readings(ingested["meter_readings"].rows),
        "records": C.conform_records(ingested["account_records"].rows),
        "supply_periods": C.conform_supply_periods(ingested["supply_periods"].rows),
        "requests": C.conform_requests(ingested["service_requests"].rows, request_patches),
        "thefts": C.conform_thefts(ingested["theft_cases"].rows, missing_date),
        "tests": C.conform_tests(ingested["scoring_list"].rows),
        "powers": C.conform_powers(ingested["power_codes"].rows),
        "rates": C.conform_rates(ingested["rate_codes"].rows),
        "suppliers": C.conform_suppliers(ingested["supplier_codes"].rows),
        "uses": C.conform_uses(ingested["use_codes"].rows),
    }


def fact_tables(
    conformed: Mapping[str, DataFrame],
    dims: Mapping[str, Dimension],
    cached: list[DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The seven fact tables, by output name.

    Intermediates kept in cache for several outputs are appended to
    `cached`, so the caller can release them after writing.
    """
    records_and_locations = X.factor_records_and_locations(
        conformed["records"], dims["accounts"], dims["powers"], dims["uses"]
    )
    tables = {
        "factored_consumptions": X.factor_consumptions(
            conformed["readings"], dims["accounts"], dims["meters"], dims["rates"]
        ),
        "factored_locations": X.factor_locations(records_and_locations),
        "factored_powerthefts": X.factor_powerthefts(
            conformed["thefts"], dims["accounts"], dims["methods"], dims["places"]
        ),
        "factored_records": X.factor_records(records_and_locations),
        "factored_representations": X.factor_representations(
            conformed["supply_periods"], dims["accounts"], dims["suppliers"]
        ),
        "factored_requests": X.factor_requests(conformed["requests"], dims["accounts"]),
        "tests": X.factor_tests(conformed["tests"], dims["accounts"]),
    }
    if cached is not None:
        cached.append(records_and_locations)
    return tables


def normalize(
    raw: Mapping[str, DataFrame],
    missing_date: str = model.DEFAULT_MISSING_DATE,
    request_patches: DataFrame | None = None,
) -> Normalized:
    """Plan the whole job over the ten raw tables.

    Required columns of all inputs are checked before any work. The
    dimensions are built (and materialized) here; the fact tables are
    returned as plans, computed when written.
    """
    missing = [t for t in model.RAW_TABLES if t not in raw]
    if missing:
        raise ValueError(f"raw tables missing: {', '.join(missing)}")
    for name in model.RAW_TABLES:
        require_columns(raw[name], model.RAW_COLUMNS[name], name)
    ingested = ingest_all({t: raw[t] for t in model.RAW_TABLES})
    conformed = conform_all(ingested, missing_date, request_patches)
    dims = all_dimensions(raw)
    tables = {name: dims[name].table for name in model.DIMENSION_TABLES}
    cached: list[DataFrame] = []
    tables.update(fact_tables(conformed, dims, cached))
    return Normalized(ingested, conformed, dims, tables, cached)


# Output tables written sorted by account id.
SORTED_OUTPUTS = {"factored_locations": "account_id", "tests": "account_id"}


def raw_row_counts(raw: Mapping[str, DataFrame]) -> dict[str, int]:
    """The rows of each raw extract, 0 for those that are missing; Parquet tables tell them from their footers."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in raw.items()]
    found = {r["name"]: r["rows"] for r in union_all(counts).collect()} if counts else {}
    return {table: found.get(table, 0) for table in model.RAW_TABLES}


def normalize_and_publish(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    out_dir: str,
    missing_date: str = model.DEFAULT_MISSING_DATE,
    request_patches: DataFrame | None = None,
    on_table_written: Callable[[str, int], None] | None = None,
    inputs: Sequence[str] = (),
    fail_on_rejects: bool = False,
    quarantined: Mapping[str, DataFrame] | None = None,
    arrived: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the whole job and publish the fifteen tables together.

    The rejects are written alongside as a sixteenth table, `rejects`, of
    the same run, and so is what was `quarantined` before, by table name. `arrived` are the raw tables that
    are new in this run, for its history; by default all of `raw`. With `fail_on_rejects`, any unreadable date stops the job
    before anything is written (`UnreadableDatesError`). Returns the
    manifest of the fifteen outputs: `table_name, rows`.
    """
    job = normalize(raw, missing_date, request_patches)
    if fail_on_rejects:
        sample = job.rejects.limit(5).collect()
        if sample:
            shown = ", ".join(f"{r['source_table']}.{r['column_name']}={r['raw_value']!r}" for r in sample)
            raise UnreadableDatesError(f"unreadable dates, for example: {shown}")
    outputs = dict(job.tables)
    outputs["rejects"] = job.rejects
    outputs |= quarantined or {}
    try:
        manifest = publish_tables(
            spark, outputs, out_dir, sort_by=SORTED_OUTPUTS, on_table_written=on_table_written, inputs=inputs,
            arrived=raw_row_counts(raw if arrived is None else arrived),
        )
    finally:
        job.release()
    return manifest.where(F.col("table_name").isin(list(model.OUTPUT_TABLES)))


def read_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw tables that a delivery folder holds; a later delivery often brings only new facts."""
    found = {}
    for table, columns in model.RAW_COLUMNS.items():
        try:
            found[table] = read_text_table(spark, f"{folder.rstrip('/')}/{table}.parquet", columns, table)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return found


def output_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current manifest of the fifteen outputs: `table_name, rows`."""
    manifest = current_manifest(spark, out_dir)
    return manifest.where(F.col("table_name").isin(list(model.OUTPUT_TABLES))).select("table_name", "rows")


def publish_delivery(
    spark: SparkSession,
    out_dir: str,
    delivery_dir: str,
    missing_date: str = model.DEFAULT_MISSING_DATE,
    request_patches: DataFrame | None = None,
) -> DataFrame:
    """Merge a newly arrived delivery into the published tables.

    Ids are ranks, so one new key can shift every later id: the run is
    rebuilt over all deliveries published so far plus the new one, and the
    fifteen tables are republished together. Readers keep the previous set
    until the new one is complete. A delivery that is published already
    changes nothing, so a job can be repeated. Returns the new manifest.
    """
    if is_published(spark, out_dir, delivery_dir):
        return output_counts(spark, out_dir)
    folders = [*published_inputs(spark, out_dir), delivery_dir]
    deliveries = [read_delivery(spark, folder) for folder in folders]
    raw = {}
    for table in model.RAW_TABLES:
        parts = [d[table] for d in deliveries if table in d]
        if not parts:
            raise ValueError(f"no delivery holds {table}")
        raw[table] = union_all(parts)
    return normalize_and_publish(spark, raw, out_dir, missing_date, request_patches, inputs=folders, arrived=deliveries[-1])
