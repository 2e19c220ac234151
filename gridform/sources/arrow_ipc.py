"""Arrow IPC (Feather v2) export and import as distributed Spark jobs.

Spark has no Arrow IPC data source, so each task writes its own partition
with pyarrow inside `mapInArrow`: one file per partition, written by the
executor that holds the rows, never gathered on the driver. Every task
attempt writes a file of its own name; the driver then records, in a small
manifest, the one file of each partition whose task succeeded. Readers
follow the manifest, so files left by failed or speculative attempts are
never read twice. Import distributes the listed files over tasks and
streams their record batches back with `mapInArrow`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_FILES_SCHEMA = "partition int, attempt bigint, path string, rows bigint"


def _filesystem_resolver():
    """A function mapping a Spark-style path or URI to a pyarrow filesystem and path.

    It is built here and captured by the task functions, so executors run it
    without importing this package.
    """

    def resolve(path: str):
        import pyarrow.fs as pafs

        if path.startswith("file:"):
            local = path[len("file:") :]
            while local.startswith("//"):
                local = local[1:]
            return pafs.LocalFileSystem(), local
        if "://" in path:
            return pafs.FileSystem.from_uri(path)
        return pafs.LocalFileSystem(), path

    return resolve


def export_arrow(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Arrow IPC files under `folder`, one per non-empty partition.

    Returns the committed file list `partition, attempt, path, rows`, which
    is also written (with the table's schema) as the folder's manifest.
    """
    folder = folder.rstrip("/")
    schema_json = df.schema.json()
    run = uuid.uuid4().hex[:12]
    _filesystem = _filesystem_resolver()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.taskAttemptId()
        path = f"{folder}/part-{part:05d}-{run}-{attempt}.arrow"
        fs, local = _filesystem(path)
        rows = 0
        writer = None
        sink = None
        for batch in batches:
            if writer is None:
                parent = local.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                sink = fs.open_output_stream(local)
                writer = pa.ipc.new_file(sink, batch.schema)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"partition": part, "attempt": attempt, "path": path, "rows": rows}],
                schema=pa.schema(
                    [("partition", pa.int32()), ("attempt", pa.int64()), ("path", pa.string()), ("rows", pa.int64())]
                ),
            )

    files = df.mapInArrow(write, _FILES_SCHEMA).collect()
    spark = df.sparkSession
    listing = spark.createDataFrame(
        [(r["partition"], r["attempt"], r["path"], r["rows"]) for r in files], _FILES_SCHEMA
    )
    spark.createDataFrame([(schema_json,)], "schema string").write.mode("errorifexists").parquet(
        f"{folder}/_schema"
    )
    listing.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return listing


def import_arrow(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Read back a folder written by `export_arrow`, following its manifest.

    Each file is a partition of its own unless `partitions` says otherwise, so a task reads
    no more of a large table than the task that wrote it.
    """
    folder = folder.rstrip("/")
    listing = spark.read.parquet(f"{folder}/_manifest")
    schema_json = spark.read.parquet(f"{folder}/_schema").collect()[0]["schema"]
    schema = StructType.fromJson(json.loads(schema_json))
    n = partitions or max(1, listing.count())
    paths = listing.select("path").repartition(n)
    _filesystem = _filesystem_resolver()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa

        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, local = _filesystem(path)
                with fs.open_input_file(local) as source:
                    reader = pa.ipc.open_file(source)
                    for i in range(reader.num_record_batches):
                        yield reader.get_batch(i)

    return paths.mapInArrow(read, schema)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables have the same columns and types and equal rows as multisets."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False
    signed = a.withColumn("__sign", F.lit(1)).union(b.withColumn("__sign", F.lit(-1)))
    return signed.groupBy(*a.columns).agg(F.sum("__sign").alias("__more")).where("__more != 0").isEmpty()


def round_trip(tables: dict[str, DataFrame], folder: str, concurrent_jobs: int = 4) -> DataFrame:
    """Export each table as Arrow IPC, read it back and compare: `table_name, rows, same`.

    Tables are handled by up to `concurrent_jobs` concurrent Spark jobs.
    """
    spark = next(iter(tables.values())).sparkSession

    def one(name: str, df: DataFrame):
        target = f"{folder.rstrip('/')}/{name}"
        export_arrow(df, target)
        back = import_arrow(spark, target)
        return name, back.count(), same_rows(df, back)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        results = list(pool.map(lambda item: one(*item), tables.items()))
    return spark.createDataFrame(results, "table_name string, rows bigint, same boolean").select(
        "table_name", F.col("rows").cast("bigint"), "same"
    )
