"""Publishing fifteen tables together: a stopped run stays invisible and a restart equals a clean run."""

import pytest
from pyspark.sql import functions as F

from gridform.plans.job import normalize_and_publish, publish_delivery
from gridform.plans.model import OUTPUT_TABLES
from gridform.sources.extracts import read_extracts
from gridform.sources.tables import current_manifest, read_published, run_history, stale_run_folders, withdraw_run

from .conftest import data_dir


class Stop(RuntimeError):
    pass


def table_rows(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def test_stopped_run_is_invisible_and_restart_matches(spark, scratch_dir):
    src = data_dir("sf0.001")
    out = f"{scratch_dir}/published"
    first = normalize_and_publish(spark, read_extracts(spark, src), out)
    first_rows = {r["table_name"]: r["rows"] for r in first.collect()}
    before = table_rows(read_published(spark, out))

    def stop_after_five(name, rows, seen=[]):
        seen.append(name)
        if len(seen) == 5:
            raise Stop(name)

    with pytest.raises(Stop):
        normalize_and_publish(spark, read_extracts(spark, src), out, on_table_written=stop_after_five)
    assert table_rows(read_published(spark, out)) == before
    assert [r["run"] for r in stale_run_folders(spark, out).collect()] == [2]

    again = normalize_and_publish(spark, read_extracts(spark, src), out)
    assert {r["table_name"]: r["rows"] for r in again.collect()} == first_rows
    assert set(first_rows) == set(OUTPUT_TABLES)
    assert table_rows(read_published(spark, out)) == before
    assert current_manifest(spark, out).select("run_id").distinct().count() == 1


def test_sorted_outputs_and_refresh_by_delivery(spark, scratch_dir):
    src = data_dir("sf0.001")
    raw = read_extracts(spark, src)
    first, second = f"{scratch_dir}/a", f"{scratch_dir}/b"
    for table, df in raw.items():
        if "delivery" in df.columns:
            df.where(F.col("delivery") == "TRAIN").write.parquet(f"{first}/{table}.parquet")
            df.where(F.col("delivery") == "TEST").write.parquet(f"{second}/{table}.parquet")
        else:
            df.write.parquet(f"{first}/{table}.parquet")
    out = f"{scratch_dir}/published"
    publish_delivery(spark, out, first)
    publish_delivery(spark, out, second)
    merged = table_rows(read_published(spark, out))
    clean = f"{scratch_dir}/clean"
    normalize_and_publish(spark, read_extracts(spark, src), clean)
    assert merged == table_rows(read_published(spark, clean))
    tests = read_published(spark, out)["tests"].collect()
    ids = [r["account_id"] for r in tests]
    assert ids == sorted(ids, key=lambda v: (v is None, v))


def test_strict_mode_stops_before_writing(spark, scratch_dir):
    from gridform.plans.job import UnreadableDatesError

    src = data_dir("sf0.01")
    out = f"{scratch_dir}/strict"
    with pytest.raises(UnreadableDatesError):
        normalize_and_publish(spark, read_extracts(spark, src), out, fail_on_rejects=True)
    assert current_manifest(spark, out) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_refresh_equals_rebuild(spark, scratch_dir, folder):
    from gridform.plans.refresh import refresh_with_delivery

    src = data_dir(folder)
    raw = read_extracts(spark, src)
    first, second = f"{scratch_dir}/a", f"{scratch_dir}/b"
    for table, df in raw.items():
        if "delivery" in df.columns:
            df.where(F.col("delivery") == "TRAIN").write.parquet(f"{first}/{table}.parquet")
            df.where(F.col("delivery") == "TEST").write.parquet(f"{second}/{table}.parquet")
        elif table in ("theft_cases", "scoring_list"):
            # Invented split of the undelivered-by-file tables: alternate rows go to each arrival.
            half = df.withColumn("__n", F.monotonically_increasing_id() % 2)
            half.where("__n = 0").drop("__n").write.parquet(f"{first}/{table}.parquet")
            half.where("__n = 1").drop("__n").write.parquet(f"{second}/{table}.parquet")
        else:
            df.write.parquet(f"{first}/{table}.parquet")
    out = f"{scratch_dir}/published"
    publish_delivery(spark, out, first, missing_date="1990-02-03")
    once = refresh_with_delivery(spark, out, second, missing_date="1990-02-03")
    again = refresh_with_delivery(spark, out, f"{second}/", missing_date="1990-02-03")
    assert sorted(once.collect()) == sorted(again.collect())
    merged = table_rows(read_published(spark, out))
    clean = f"{scratch_dir}/clean"
    normalize_and_publish(spark, read_extracts(spark, src), clean, missing_date="1990-02-03")
    rebuilt = table_rows(read_published(spark, clean))
    for name in OUTPUT_TABLES:
        assert merged[name] == rebuilt[name], name


def test_history_and_stale_folders(spark, scratch_dir):
    import os

    from gridform.plans.refresh import refresh_with_delivery

    raw = read_extracts(spark, data_dir("sf0.001"))
    first, second = f"{scratch_dir}/a", f"{scratch_dir}/b"
    for table, df in raw.items():
        df.where("delivery = 'TRAIN'" if "delivery" in df.columns else "true").write.parquet(f"{first}/{table}.parquet")
        if "delivery" in df.columns:
            df.where("delivery = 'TEST'").write.parquet(f"{second}/{table}.parquet")
    out = f"{scratch_dir}/published"
    assert run_history(spark, out).collect() == [] == stale_run_folders(spark, out).collect()
    counts = [{r["table_name"]: r["rows"] for r in publish_delivery(spark, out, first).collect()}]
    early = set(map(tuple, run_history(spark, out).collect()))

    def stop(name, rows):
        raise Stop(name)

    with pytest.raises(Stop):
        normalize_and_publish(spark, raw, out, on_table_written=stop)
    counts.append({r["table_name"]: r["rows"] for r in refresh_with_delivery(spark, out, second).collect()})

    history = run_history(spark, out).where("table_name NOT IN ('rejects')").collect()
    assert early < set(map(tuple, run_history(spark, out).collect()))
    assert [sum(r["run"] == run for r in history) for run in (1, 2, 3)] == [25, 25, 0]
    for run in (1, 2):
        assert {r["table_name"]: r["rows"] for r in history if r["run"] == run and r["role"] == "output"} == counts[run - 1]
    for table, df in raw.items():
        assert sum(r["rows"] for r in history if r["role"] == "input" and r["table_name"] == table) == df.count()
    assert len({r["published_at"] for r in history}) == 2
    assert max(r["published_at"] for r in history if r["run"] == 1) < min(r["published_at"] for r in history if r["run"] == 2)

    assert [r["run"] for r in stale_run_folders(spark, out).collect()] == [2]
    oldest = min(os.listdir(f"{out}/manifests"))
    withdraw_run(spark, out, oldest)
    stale = stale_run_folders(spark, out).orderBy("run").collect()
    assert [r["run"] for r in stale] == [1, 2]
    for r in stale:
        folder = r["folder"].removeprefix("file:")
        files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names]
        assert r["bytes"] == sum(map(os.path.getsize, files)) > 0
    # No published table reads a file from a folder listed as stale.
    read = [f for df in read_published(spark, out).values() for f in df.inputFiles()]
    assert read and not any(os.path.basename(r["folder"]) in f for r in stale for f in read)
    assert len(run_history(spark, out).select("run").distinct().collect()) == 2
