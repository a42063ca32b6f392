"""What stays on disk: change stores, managed tables, quarantines and partitioned output."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import checks
from postalytics.operators import changes, graph, summaries
from postalytics.plans import departments, storage
from postalytics.runtime import temporary_tables, work_path
from postalytics.streaming import jobs as J


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(folder):
    return {
        os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
        for d, _, names in os.walk(folder.removeprefix("file:")) for f in names
    }


@pytest.fixture
def feed(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/locality_changes.parquet")


def test_merges_leave_stored_files_alone_and_repeats_add_nothing(spark, mid_dir, feed):
    base = departments._localities(spark, mid_dir)
    store = work_path(spark, "store-files")
    J.initialize_store(base, store)
    before = _files(store)
    J.merge_changes(spark, feed.where("delivery_id <= 30"), store)
    J.merge_changes(spark, feed.where("delivery_id > 30"), store)
    J.merge_changes(spark, feed.where("delivery_id <= 30"), store)
    assert before and before.items() <= _files(store).items()
    assert spark.read.parquet(f"{store}/version-0/changes/batch=3").count() == 0
    expected = _rows(changes.apply_changes(base, feed))
    assert _rows(J.read_store(spark, store)) == expected
    J.compact_store(spark, store)
    J.merge_changes(spark, feed.where("delivery_id <= 20"), store)
    assert _rows(J.read_store(spark, store)) == expected


def test_a_failure_inside_a_batch_is_made_good_by_the_restart(spark, mid_dir, feed, monkeypatch):
    base = departments._localities(spark, mid_dir)
    root = work_path(spark, "store-failure")
    feed.write.parquet(f"{root}/landing")
    J.initialize_store(base, f"{root}/store")
    run = lambda: J.run_to_completion(
        J.change_apply_stream(spark.readStream.schema(S.CHANGES_SCHEMA).parquet(f"{root}/landing"), f"{root}/store", f"{root}/ck")
    )
    write = J.write_batch

    def write_half(df, folder, batch_id, *more):
        write(df.where(F.xxhash64("code_postal") % 2 == 0), folder, batch_id, *more)
        raise OSError("disk lost")

    monkeypatch.setattr(J, "write_batch", write_half)
    with pytest.raises(Exception, match="disk lost"):
        run()
    monkeypatch.undo()
    run()
    assert _rows(J.read_store(spark, f"{root}/store")) == _rows(changes.apply_changes(base, feed))


def test_managed_tables_in_a_later_session(mid_dir, scratch_dir):
    """The first session's files lie where the second one wants to save its tables."""
    script = f"""
import os
from pyspark.sql import SparkSession
from postalytics.plans import storage
from postalytics.sources import catalog
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", {scratch_dir!r} + "/warehouse").getOrCreate())
for _ in range(2):
    table = storage.people_managed_table(spark, {mid_dir!r})
    print("ROWS", table.count())
    names = [d.name + "." + t.name for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)]
    print("TYPES", [spark.catalog.getTable(n).tableType for n in names if n.endswith("postal_people")])
print("ROWS", spark.read.parquet({mid_dir!r} + "/people.parquet").count())
os.makedirs({scratch_dir!r} + "/extracts", exist_ok=True)
with open({scratch_dir!r} + "/extracts/part.txt", "w") as out:
    out.write("a;b;c;d;e;f\\n01001;X;01400;;X;\\n")
os.makedirs({scratch_dir!r} + "/warehouse/cycle_managed", exist_ok=True)  # left by a session that was cut short
print("CYCLE", catalog.lifecycle(spark, "cycle", {scratch_dir!r} + "/extracts").first().nb_rows)
"""
    counts, others = [], []
    for _ in range(2):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        done = subprocess.run(
            [sys.executable, "-c", script], cwd=scratch_dir, capture_output=True, text=True, timeout=300,
            env=os.environ | {"PYTHONPATH": root},
        )
        counts += [line for line in done.stdout.splitlines() if line.startswith("ROWS")]
        others += [line for line in done.stdout.splitlines() if line.startswith(("TYPES", "CYCLE"))]
    assert len(counts) == 6 and len(set(counts)) == 1
    assert others == ["TYPES ['MANAGED']", "TYPES ['MANAGED']", "CYCLE 1"] * 2


def test_partitioned_write_has_few_files_from_many_tasks(spark, mid_dir):
    back = storage.refined_write_by_department(spark.newSession(), mid_dir)
    assert len(back.inputFiles()) <= 1.2 * back.select(S.DEPARTMENT).distinct().count() + 8


def test_quarantined_extract_lines(spark, mid_dir):
    status = storage.extract_line_quarantine(spark, mid_dir)
    folder = os.path.dirname(status.inputFiles()[0])
    kept = spark.read.parquet(folder + "-quarantine")
    assert _rows(kept) == _rows(status.where("status = 'bad_field_count'")) != []


def test_final_newlines_are_not_part_of_a_code(spark):
    df = spark.createDataFrame([("75001", "75056"), ("75001\n", "75056\n"), ("2A004", "2A004")], "postal string, insee string")
    got = df.select(checks.postal_code_ok("postal").alias("p"), checks.insee_code_ok("insee").alias("i")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, True)]


def test_distance_statistics_of_text(spark):
    df = spark.createDataFrame([("10", "10.5"), ("10", "9"), ("10", "x"), ("10", None), ("10", "2")], "departement string, distance string")
    assert [tuple(r) for r in summaries.distance_stats_exact(df).collect()] == [("10", 9.0, 21.5 / 3)]


@pytest.mark.parametrize("broadcast_rows", [0, 200_000])
def test_one_giant_component(spark, broadcast_rows):
    # Municipalities 0000 to 2999 share one code; ten more hang on in a chain; two stay alone.
    rows = [(f"{i:04}", "75000") for i in range(3000)] + [(f"{2999 + i:04}", f"8{i // 2:04}") for i in range(1, 11)]
    rows += [(f"{2999 + i:04}", f"8{(i + 1) // 2:04}") for i in range(1, 11)] + [("2999", "80000"), ("9000", "99999"), ("9001", None)]
    df = spark.createDataFrame(rows, "code_commune_insee string, code_postal string")
    out = graph.components(df, broadcast_rows).groupBy("component", "component_size").count().collect()
    assert sorted(map(tuple, out)) == [("0000", 3010, 3010), ("9000", 1, 1), ("9001", 1, 1)]


def test_temporary_tables_go_and_kept_ones_stay(spark):
    from postalytics.runtime import materialize

    with temporary_tables(spark) as tables:
        gone = materialize(spark.range(5))
        kept = tables.keep(gone.where("id > 2"))
        paths = [df.inputFiles()[0].removeprefix("file://") for df in (gone, kept)]
        assert all(map(os.path.exists, paths))
    assert list(map(os.path.exists, paths)) == [False, True] and kept.count() == 2
