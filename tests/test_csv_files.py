"""CSV files on storage: per-file header binding equals the line-table parser; a week runs from files."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nutrilake.operators import contracts
from nutrilake.plans import files as FJ
from nutrilake.plans import uploads as U
from nutrilake.sources import csv_files, tables
from nutrilake.sources.layers import LayerStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landing(spark):
    """The sf0.01 uploads written out as real CSV files, one per uploaded file."""
    import tempfile
    root = tempfile.mkdtemp(prefix="landing-", dir=spark.conf.get("spark.nutrilake.scratch"))
    rows = tables.upload_lines(spark, f"{data_dir()}/sf0.01").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(lines)) + "\n")
    return root


def test_file_headers(spark, landing):
    heads = {os.path.basename(r.file_path): list(r.header)
             for r in csv_files.file_headers(spark, f"{landing}/inbox/*/*.csv").collect()}
    assert len(heads) == 11
    assert heads["foodlog_week_2023-12-11_resend.csv"][-1] == "carbs_g"
    assert heads["clients_2024-01-01.csv"][-1] == "coach_id"


@pytest.mark.parametrize("kind", ["clients", "foodlog"])
def test_scan_equals_line_parser(spark, landing, kind):
    contract = U.uploads.KIND_CONTRACTS[kind]
    got = FJ.read_kind(spark, f"{landing}/inbox/*/*.csv", kind, strict=False)
    mark = U.uploads.KIND_MARKS[kind]
    got = got.filter(F.col("source_file").contains(mark))
    batch = U.UploadBatch(spark, f"{data_dir()}/sf0.01")
    want = batch.clients if kind == "clients" else batch.log
    cols = [*contract, U.uploads.KIND_EXTRAS[kind]]

    def keyed(df):
        return Counter((os.path.basename(r.source_file), *[r[c] for c in cols]) for r in df.collect())

    assert keyed(got) == keyed(want)


def test_run_week_from_files(spark, landing, scratch):
    store = LayerStore(spark, scratch)
    counts = {(r.layer, r.table_name): r.row_count for r in FJ.run_week_from_files(
        spark, f"{landing}/inbox/*/clients_2024-01-01.csv", f"{landing}/inbox/*/foodlog_week_2024-01-01.csv",
        store, "stamp").collect()}
    batch_counts = {(r.layer, r.table_name): r.row_count for r in U.run_week(
        spark, U.UploadBatch(spark, f"{data_dir()}/sf0.01"), "2024-01-01", LayerStore(spark, scratch + "-lines"),
        "stamp").collect()}
    assert counts == batch_counts
    with pytest.raises(contracts.ContractError, match="fat_g"):
        FJ.run_week_from_files(spark, f"{landing}/inbox/*/clients_2023-12-11.csv",
                               f"{landing}/inbox/*/foodlog_week_2023-12-11*.csv", LayerStore(spark, scratch + "-bad"))


def test_write_csv_round_trip(spark, scratch):
    # Made up for the test: quotes, commas, spaces at the ends, an empty text and nulls.
    df = spark.createDataFrame([("a", 'x "y", z', 1.5), (" b ", "", None), (None, None, 2.0)],
                               "k string, v string, n double")
    csv_files.write_csv(df, f"{scratch}/out")
    from nutrilake.operators.serving import read_csv_report
    back = read_csv_report(spark, f"{scratch}/out", "k string, v string, n double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_line_breaks_and_quoted_headers(spark, scratch):
    # Made up for the test: records over several lines, quoted names and files that end too early.
    header = '"log_id",user_id,"timestamp","meal_type",calories,protein_g,carbs_g,fat_g,"food_item"'
    row = "{},U1,2024-01-01 08:00:00,lunch,400,20,50,10,{}"
    files = {"a/good.csv": [header, row.format("L1", '"rice,'), "", '  and ""beans"""', "", row.format("L2", '5" wrap')],
             "a/open.csv": [header, row.format("L3", "soup"), row.format("L4", '"stew'), "with, \"\"salt"],
             "b/short.csv": ["log_id,user_id", "L5,U1"],
             "b/turned.csv": [header, row.format("L6", '"one'), 'two"', row.format("L7", '"three'), "", 'four"']}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    store = LayerStore(spark, f"{scratch}/store")
    found = FJ.load_log_folder(spark, f"{scratch}/in", store)
    assert {r.log_id: (r.source_file, r.food_item) for r in found.collect()} == {
        "L1": ("a/good.csv", 'rice,\n\n  and "beans"'), "L2": ("a/good.csv", '5" wrap'),
        "L6": ("b/turned.csv", "one\ntwo"), "L7": ("b/turned.csv", "three\n\nfour")}
    reasons = dict(map(tuple, store.read("raw", "rejected_files").collect()))
    assert reasons == {"a/open.csv": csv_files.OPEN_QUOTE, "b/short.csv":
                       "lacks calories, carbs_g, fat_g, food_item, meal_type, protein_g, timestamp"}
