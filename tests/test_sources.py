"""Reading the curated term file and the stream of curated rows."""

from __future__ import annotations

import datetime as dt
import os

from arborist.operators.curation import validate_curated_terms
from arborist.sources.tables import EXTENSIONS_SCHEMA, read_extensions_csv
from arborist.streaming.curated import read_intake_result, run_curated_intake_stream
from fixtures import atoms_df, sort_rows


def write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_csv_keeps_commas_quotes_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "curated.csv")
    # Made-up curated rows for the test, with Windows line endings.
    write(
        path,
        'CHILDDUI,SUPPTERM,PARENTDUI,PARENTTERM,RATIONALE\r\n'
        'E900417,"Sneeze, lunar",D800052,Odd sneezes,"Said ""broad"", on\r\ntwo lines"\r\n'
        'E900418,NA,D800377,,Plain\r\n',
    )
    got = {r.childdui: r for r in read_extensions_csv(spark, path).collect()}
    assert got["E900417"].suppterm == "Sneeze, lunar"
    assert got["E900417"].rationale == 'Said "broad", on\r\ntwo lines'
    assert got["E900418"].suppterm == "NA" and got["E900418"].parentterm is None


def test_csv_columns_are_picked_by_name(spark, scratch):
    path = os.path.join(scratch, "reordered.csv")
    write(path, "rationale,parentdui,childdui,suppterm,parentterm\nWhy,D4,E1,Added,Shared\n")
    row = read_extensions_csv(spark, path).first()
    assert (row.childdui, row.suppterm, row.parentdui, row.rationale) == ("E1", "Added", "D4", "Why")


def test_closure_takes_curated_terms_from_a_csv_file(spark, data_root, scratch):
    from arborist.plans.jobs import ancestor_closure_job

    folder = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "closure-terms.csv")
    columns = ("childdui", "suppterm", "parentdui", "parentterm", "rationale")
    stored = spark.read.parquet(f"{folder}/extensions.parquet").select(*columns)
    stored.toPandas().to_csv(path, index=False)
    from_csv, from_table = ancestor_closure_job(spark, folder, path), ancestor_closure_job(spark, folder)
    assert sort_rows(map(tuple, from_csv.collect())) == sort_rows(map(tuple, from_table.collect()))


def test_stream_restart_neither_loses_nor_repeats_rows(spark, scratch):
    source = os.path.join(scratch, "stream-source")
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up curated rows arriving in three drops; E3 is filed 90 days late and E1 repeats.
    batches = [
        [("E1", "One", "D1", None, "r", base), ("E2", " ", "D1", None, "r", base)],
        [("E3", "Three", "D404", None, "r", base - dt.timedelta(days=90)), ("E1", "One", "D1", None, "r", base)],
        [("E4", "Four", None, None, "r", base)],
    ]
    atoms = atoms_df(spark, [("K1", "MSH", "MH", "D1", "Root")])
    sinks = os.path.join(scratch, "stream-sinks")
    checkpoint = os.path.join(scratch, "stream-checkpoint")
    for rows in batches:
        spark.createDataFrame(rows, EXTENSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_curated_intake_stream(spark, source, atoms, f"{sinks}/accepted", f"{sinks}/quarantine", checkpoint)
    run_curated_intake_stream(spark, source, atoms, f"{sinks}/accepted", f"{sinks}/quarantine", checkpoint)
    result = read_intake_result(spark, f"{sinks}/accepted", f"{sinks}/quarantine")
    everything = spark.createDataFrame([r for b in batches for r in b], EXTENSIONS_SCHEMA)
    expected = validate_curated_terms(everything, atoms)
    assert sort_rows(tuple(r) for r in result.collect()) == sort_rows(tuple(r) for r in expected.collect())
    problems = {r.childdui: r.problem for r in result.collect()}
    assert problems == {"E1": None, "E2": "missing_name", "E3": "unknown_parent", "E4": "missing_parent"}


def test_stream_job_into_a_new_output_folder_lands_every_row(spark, data_root, scratch):
    from arborist.session import OUTPUT_DIR_KEY
    from arborist.streaming.curated import curated_daily_intake_job

    folder = os.path.join(data_root, "sf0.01")
    before = spark.conf.get(OUTPUT_DIR_KEY)
    totals = []
    try:
        for name in ("first", "second"):
            spark.conf.set(OUTPUT_DIR_KEY, os.path.join(scratch, "stream-outputs", name))
            totals.append(curated_daily_intake_job(spark, folder).agg({"row_count": "sum"}).first()[0])
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, before)
    assert totals[0] == totals[1] and totals[0] > 0


def test_kept_results_follow_added_replaced_and_missing_rows(spark, scratch):
    from arborist.plans.analysis import latest_curated_terms_job
    from arborist.streaming.curated import curated_daily_intake_job, curated_terms_stream_job

    folder = os.path.join(scratch, "changing-snapshot")
    day = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    atoms_df(spark, [("K1", "MSH", "MH", "D1", "Root")]).write.parquet(f"{folder}/atoms.parquet")

    def store(codes, mode):
        # Made-up curated rows, one per code.
        rows = [(code, "Name", "D1", None, "r", day) for code in codes]
        df = spark.createDataFrame(rows, EXTENSIONS_SCHEMA).coalesce(1)
        df.write.mode(mode).parquet(f"{folder}/extensions.parquet")

    def results():
        codes = [sorted(r.childdui for r in job(spark, folder).collect()) for job in (curated_terms_stream_job, latest_curated_terms_job)]
        return codes, sum(r.row_count for r in curated_daily_intake_job(spark, folder).collect())

    def places():
        root = spark.conf.get("spark.arborist.output.dir")
        names = ("curated_terms_stream", "curated_daily_intake", "latest_curated_terms")
        return {name: set(os.listdir(os.path.join(root, name))) for name in names}

    store([], "overwrite")
    assert results() == ([[], []], 0)
    store(["E1", "E2"], "append")
    assert results() == ([["E1", "E2"]] * 2, 2)
    before = places()
    store(["E3"], "append")
    assert results() == ([["E1", "E2", "E3"]] * 2, 3)
    assert places() == before
    store(["E4"], "overwrite")
    assert results() == ([["E4"]] * 2, 1)


def test_walk_state_changes_when_a_table_is_rewritten_in_place(spark, data_root, scratch):
    import shutil
    import time

    from arborist.plans.jobs import snapshot_walk_state
    from arborist.sources.tables import read_table

    snap = os.path.join(scratch, "rewritten-snapshot")
    os.makedirs(snap)
    target = os.path.join(snap, "relations.parquet")
    shutil.copyfile(os.path.join(data_root, "sf0.001", "relations.parquet"), target)

    def state():
        return snapshot_walk_state(spark, read_table(spark, snap, "relations"), "descendants", "C0000102", 5)

    first = state()
    assert state() == first
    time.sleep(1.1)
    shutil.copyfile(os.path.join(data_root, "sf0.01", "relations.parquet"), target)
    assert state() != first


def test_walk_over_a_table_of_several_files_keeps_a_missing_parent(spark, scratch):
    from arborist.plans.jobs import walk_descendants_job

    folder = os.path.join(scratch, "several-files")
    rows = [
        (1, "C0000102", None, "MSH", "PAR", None),
        (2, "C2", "C0000102", "MSH", "PAR", None),
        (3, "C3", "C2", "MSH", "RB", None),
        (4, "C4", "C3", "SRC", "PAR", None),
    ]
    schema = "rel_id long, cui1 string, cui2 string, sab string, rel string, rela string"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/relations.parquet")
    got = {tuple(r) for r in walk_descendants_job(spark, folder).collect()}
    assert got == {(None, "C0000102", 1), ("C0000102", "C2", 2), ("C2", "C3", 3)}


def test_many_small_files_are_read_in_one_batch_without_reading_all_names(spark, scratch):
    source, sinks = os.path.join(scratch, "small-files"), os.path.join(scratch, "small-files-sinks")
    filed = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up curated rows, one file each.
    rows = [(f"E{i}", "Name", "D1", None, "r", filed) for i in range(6)]
    for row in rows:
        spark.createDataFrame([row], EXTENSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    names = os.path.join(scratch, "small-files-names")
    atoms_df(spark, [("K1", "MSH", "MH", "D1", "Root")]).write.parquet(names)
    started = run_curated_intake_stream(
        spark, source, spark.read.parquet(names), f"{sinks}/accepted", f"{sinks}/quarantine", f"{sinks}-checkpoint"
    )
    assert [query.lastProgress.batchId for query in started] == [0, 0]
    assert all("small-files-names" not in query._jsq.explainInternal(True) for query in started)
    assert read_intake_result(spark, f"{sinks}/accepted", f"{sinks}/quarantine").count() == len(rows)
