"""Streaming jobs resume exactly once: input arrives in several files with restarts in between."""

import os

from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.operators import changes, refine, summaries
from postalytics.plans import streams
from postalytics.runtime import work_path
from postalytics.streaming import jobs as J


def _split_into_files(df, folder, column, groups):
    """Write ``df`` as one Parquet folder per group of ``column`` values, in order."""
    paths = []
    for i, values in enumerate(groups):
        path = os.path.join(folder, f"part{i:02d}")
        df.where(F.col(column).isin(values)).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_department_counts_resume_exactly_once(spark, odd_dir):
    base = spark.read.parquet(f"{odd_dir}/localities.parquet").select(*S.RAW_COLUMNS)
    tagged = base.withColumn("_g", F.pmod(F.xxhash64(*S.RAW_COLUMNS), F.lit(3)))
    root = work_path(spark, "test-stream-counts")
    landing = f"{root}/landing"
    staged = _split_into_files(tagged, f"{root}/staging", "_g", [[0], [1], [2]])
    expected = _rows(summaries.department_counts(refine.with_department(base)))
    for i, path in enumerate(staged):
        # Each restart sees one more file land in the watched folder.
        spark.read.parquet(path).drop("_g").write.mode("overwrite").parquet(f"{landing}/f{i}")
        stream = spark.readStream.schema(S.RAW_SCHEMA).parquet(f"{landing}/*")
        J.run_to_completion(J.department_counts_stream(stream, f"{root}/out", f"{root}/ck"))
    assert _rows(spark.read.parquet(f"{root}/out")) == expected


def test_change_apply_stream_with_late_deliveries_and_restarts(spark, mid_dir):
    base = spark.read.parquet(f"{mid_dir}/localities.parquet").select(*S.RAW_COLUMNS)
    feed = spark.read.parquet(f"{mid_dir}/locality_changes.parquet")
    root = work_path(spark, "test-stream-apply")
    staged = _split_into_files(feed, f"{root}/staging", "delivery_id", [list(range(1, 20)), list(range(20, 40)), list(range(40, 53))])
    J.initialize_store(base, f"{root}/store")
    for i, path in enumerate(staged):
        spark.read.parquet(path).write.mode("overwrite").parquet(f"{root}/landing/f{i}")
        stream = spark.readStream.schema(S.CHANGES_SCHEMA).parquet(f"{root}/landing/*")
        J.run_to_completion(J.change_apply_stream(stream, f"{root}/store", f"{root}/ck"))
    assert _rows(J.read_store(spark, f"{root}/store")) == _rows(changes.apply_changes(base, feed))


def test_change_windows_do_not_depend_on_batch_split(spark, mid_dir):
    feed = spark.read.parquet(f"{mid_dir}/locality_changes.parquet")
    results = []
    for groups in ([list(range(1, 53))], [[d] for d in range(1, 53, 1)][:5] + [list(range(6, 53))]):
        root = work_path(spark, "test-stream-windows")
        staged = _split_into_files(feed, f"{root}/staging", "delivery_id", groups)
        for i, path in enumerate(staged):
            spark.read.parquet(path).write.mode("overwrite").parquet(f"{root}/landing/f{i:02d}")
            stream = spark.readStream.schema(S.CHANGES_SCHEMA).parquet(f"{root}/landing/*")
            J.run_to_completion(J.change_windows_stream(stream, f"{root}/state", f"{root}/ck"))
        results.append(_rows(J.change_window_counts(spark, f"{root}/state")))
    assert results[0] == results[1]


def test_extract_ingest_stream_processes_each_file_once(spark, scratch_dir):
    # Made-up extract files landing one by one, with a restart after each.
    header = "code_commune_insee;nom_de_la_commune;code_postal;ligne_5;libelle_d_acheminement;coordonnees_gps"
    batches = [
        ["01001;A;01400;;A;46.1,4.9", "01002;B;01400;X;B;"],
        ["2A004;C;20000;;C;41.9,8.7"],
        ["02001;D;02100;;D;49.5,3.6", "02001;D;02100;;D;49.5,3.6"],
    ]
    landing = os.path.join(scratch_dir, "landing")
    root = work_path(spark, "test-stream-ingest")
    for i, lines in enumerate(batches):
        folder = os.path.join(landing, f"drop{i}")
        os.makedirs(folder)
        with open(os.path.join(folder, f"extract_{i}.csv"), "w", encoding="utf-8") as f:
            f.write("\n".join([header] + lines) + "\n")
        query = J.extract_ingest_stream(spark, f"{landing}/*/*.csv", f"{root}/table", f"{root}/ck")
        J.run_to_completion(query)
    got = sorted(map(tuple, spark.read.parquet(f"{root}/table").collect()), key=repr)
    want = sorted(
        (tuple(v if v != "" else None for v in line.split(";")) for lines in batches for line in lines), key=repr
    )
    assert got == want


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch_dir):
    for name in ("localities", "locality_changes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (streams.streaming_department_counts, streams.streaming_change_windows, streams.streaming_change_apply):
        expected = _rows(query(spark, small_dir))
        assert expected and _rows(query(spark, scratch_dir)) == expected
