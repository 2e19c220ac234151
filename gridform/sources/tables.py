"""Publishing a set of Parquet tables together, and reading the current set.

Layout under an output folder:

    runs/<run_id>/<table>/        one Parquet dataset per table
    manifests/<run_id>/           a small table: run_id, sequence, role, table_name, rows, path, inputs
    withdrawals/<run_id>/         marks a published run that nobody needs any more

A run writes every table into its own fresh `runs/<run_id>` folder and only
then writes its manifest. Spark's commit protocol makes each dataset appear
whole or not at all, and readers only follow committed manifests, so:

- earlier published output stays intact and readable until a new run is
  complete;
- a run that stops part-way leaves nothing a reader can see (its folder is
  never named by a manifest);
- readers always get all tables of one run, never a mix.

A manifest also counts the raw rows that arrived for its run (role `input`), so the
manifests are the history of all published runs: `run_history`.

Nothing is deleted or overwritten. Folders that no manifest needs, of stopped or
withdrawn runs, are listed by `stale_run_folders` and removed by whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MANIFEST_SCHEMA = (
    "run_id string, sequence bigint, table_name string, rows bigint, path string, inputs array<string>, role string"
)
INPUT, OUTPUT = "input", "output"


def new_run_id() -> str:
    """A run id that sorts by start time and is unique."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    sort_by: Mapping[str, str] | None = None,
    on_table_written: Callable[[str, int], None] | None = None,
    run_id: str | None = None,
    inputs: Sequence[str] = (),
    concurrent_jobs: int = 4,
    arrived: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write `tables` as one run and publish them together; return the manifest.

    `sort_by` names tables to be written sorted by a column. After each
    table is written, `on_table_written(name, rows)` is called, which lets
    callers report progress. Tables are written by up to `concurrent_jobs`
    concurrent Spark jobs; the manifest is written only after all of them
    succeeded, so a failure anywhere publishes nothing. `inputs` names the
    input folders the run was built from, and `arrived` counts the raw rows
    that came in for it, by extract; both are kept in the manifest. Returns
    one row per table: `table_name, rows`.
    """
    out_dir = out_dir.rstrip("/")
    run_id = run_id or new_run_id()
    sort_by = dict(sort_by or {})

    def write(name: str, df: DataFrame) -> tuple[str, int, str]:
        path = f"{out_dir}/runs/{run_id}/{name}"
        if name in sort_by:
            df = df.orderBy(F.col(sort_by[name]).asc_nulls_last())
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), path

    written = []
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        futures = [pool.submit(write, name, df) for name, df in tables.items()]
        try:
            for future in as_completed(futures):
                name, rows, path = future.result()
                written.append((name, rows, path))
                if on_table_written is not None:
                    on_table_written(name, rows)
        except BaseException:
            for f in futures:
                f.cancel()
            raise
    sequence = time.time_ns()
    entries = [(run_id, sequence, n, r, p, list(inputs), OUTPUT) for n, r, p in written]
    entries += [(run_id, sequence, n, r, None, list(inputs), INPUT) for n, r in (arrived or {}).items()]
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/manifests/{run_id}")
    return spark.read.parquet(f"{out_dir}/manifests/{run_id}").where(F.col("role") == OUTPUT).select("table_name", "rows")


def _entries(spark: SparkSession, out_dir: str, kind: str, schema: str) -> DataFrame:
    """All small tables under `<out_dir>/<kind>`, empty if there are none."""
    try:
        return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{kind}/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def all_manifests(spark: SparkSession, out_dir: str, withdrawn: bool = False) -> DataFrame:
    """The manifests of all published runs; those of withdrawn runs only if asked for."""
    manifests = _entries(spark, out_dir, "manifests", MANIFEST_SCHEMA).withColumn("role", F.coalesce("role", F.lit(OUTPUT)))
    if withdrawn:
        return manifests
    return manifests.join(_entries(spark, out_dir, "withdrawals", "run_id string"), "run_id", "left_anti").select(manifests.columns)


def withdraw_run(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Mark a published run as no longer needed: readers and refreshes pass over its manifest.

    Nothing is deleted. The run stays in the history, and its folder shows up among the
    stale ones.
    """
    entry = spark.createDataFrame([(run_id,)], "run_id string")
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/withdrawals/{run_id}")


def current_manifest(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The manifest of the latest completed run, or None if nothing is published."""
    all_runs = all_manifests(spark, out_dir)
    latest = all_runs.agg(F.max(F.struct("sequence", "run_id")).alias("m")).collect()[0]["m"]
    if latest is None:
        return None
    return all_runs.where((F.col("run_id") == F.lit(latest["run_id"])) & (F.col("role") == OUTPUT))


def run_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published run with its time and row counts: `run, published_at, role, table_name, rows`.

    Runs are numbered from 1 in the order they were published. Rows with the role `input`
    count the raw rows that newly arrived for the run, those with the role `output` the
    rows of each table it published. The entries are the runs' manifests, so a run has
    them exactly if it was published, and later runs cannot change them.
    """
    manifests = all_manifests(spark, out_dir, withdrawn=True)
    numbered = manifests.select("run_id", "sequence").distinct().select(
        "run_id", F.row_number().over(Window.orderBy("sequence", "run_id")).cast("bigint").alias("run")
    )
    return manifests.join(numbered, "run_id").select(
        "run", F.timestamp_micros(F.expr("sequence div 1000")).alias("published_at"), "role", "table_name", "rows"
    )


def published_inputs(spark: SparkSession, out_dir: str) -> list[str]:
    """The input folders of the current run, empty if nothing is published."""
    manifest = current_manifest(spark, out_dir)
    if manifest is None:
        return []
    row = manifest.select("inputs").limit(1).collect()
    return list(row[0]["inputs"] or []) if row else []


def is_published(spark: SparkSession, out_dir: str, folder: str) -> bool:
    """Whether the current run was built from `folder`, among others."""
    return folder.rstrip("/") in [f.rstrip("/") for f in published_inputs(spark, out_dir)]


def read_published(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the current run, by name."""
    manifest = current_manifest(spark, out_dir)
    if manifest is None:
        raise FileNotFoundError(f"nothing is published under {out_dir}")
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in manifest.collect()}


def _file_system(spark: SparkSession, folder: str):
    """Spark's own file system for a folder, showing all files, and the folder's path in it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(files):
        files = files.getRawFileSystem()
    return files, path


def stale_run_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Run folders that no manifest names: `run, folder, bytes, last_modified`.

    They belong to runs that stopped before publishing or were withdrawn. Runs are
    numbered from 1 in the order they started, published or not. `bytes` is the size of
    all files in the folder, also hidden and temporary ones, and `last_modified` the
    latest change of any of them: a folder that changed lately may belong to a run still
    at work. Listing deletes nothing, and deleting what is listed leaves every table of
    the remaining manifests as it is.
    """
    named = {r["path"] for r in all_manifests(spark, out_dir).select("path").where("path IS NOT NULL").collect()}
    known = {r["run_id"] for r in all_manifests(spark, out_dir, withdrawn=True).select("run_id").distinct().collect()}
    needed = {path.rsplit("/runs/", 1)[1].split("/")[0] for path in named}
    files, runs = _file_system(spark, f"{out_dir.rstrip('/')}/runs")
    folders = {s.getPath().getName(): s for s in files.listStatus(runs) if s.isDirectory()} if files.exists(runs) else {}
    numbers = {run_id: i for i, run_id in enumerate(sorted(known | set(folders)), 1)}
    rows = []
    for run_id in sorted(set(folders) - needed):
        size, changed = 0, folders[run_id].getModificationTime()
        inside = files.listFiles(folders[run_id].getPath(), True)
        while inside.hasNext():
            status = inside.next()
            size += status.getLen()
            changed = max(changed, status.getModificationTime())
        when = dt.datetime.fromtimestamp(changed / 1000, dt.timezone.utc)
        rows.append((numbers[run_id], folders[run_id].getPath().toString(), size, when))
    return spark.createDataFrame(rows, "run bigint, folder string, bytes bigint, last_modified timestamp")
