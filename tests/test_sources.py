"""CSV stock sheets and seed files read into the table shapes the operators take."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from stockpulse.operators import history as HI
from stockpulse.operators import uploads as UP
from stockpulse.sources.csv import csv_cells, csv_records, import_csv_folder, read_seed_csv, read_upload_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_upload_csv_round_trip(spark, scratch):
    # stock sheets made up for the test, with quoted cells and a file missing a column
    a, b = os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")
    _write(a, ' Item ,QTY,Cost,Cat\nRice,12.7,abc,Grain\n"Dal, split",5,"1,200",\n\n"Oil ""gold""",3,45.5,Oil\n')
    _write(b, "price,name\n10,Salt\n")
    os.utime(a, (1_700_000_000, 1_700_000_000))
    os.utime(b, (1_700_000_100, 1_700_000_100))
    files, lines = read_upload_csv(spark, [a, b])
    f = {r["file_name"]: r for r in files.collect()}
    assert f["a.csv"]["headers"] == [" Item ", "QTY", "Cost", "Cat"]
    assert f["b.csv"]["headers"] == ["price", "name"]
    assert f["a.csv"]["uploaded_at"] < f["b.csv"]["uploaded_at"]
    clean = {(r["product"], r["line_no"]): r for r in UP.clean_upload_lines(UP.normalize_upload_columns(files, lines)).collect()}
    assert set(clean) == {("Rice", 2), ("Dal, split", 3), ('Oil "gold"', 5)}
    assert (clean[("Rice", 2)]["inventory"], clean[("Rice", 2)]["price"], clean[("Rice", 2)]["category"]) == (12, 0.0, "Grain")
    assert clean[("Dal, split", 3)]["price"] == 0.0 and clean[("Dal, split", 3)]["category"] is None
    rejects = UP.upload_rejects(files, UP.clean_upload_lines(UP.normalize_upload_columns(files, lines))).collect()
    assert [(r["reason"], r["missing"]) for r in rejects] == [("missing_column", ["inventory"])]


def test_seed_csv_to_daily(spark, scratch):
    # a seed file made up for the test
    p = os.path.join(scratch, "seed.csv")
    _write(p, "Date,Product_Name,Category,Units_Sold,Inventory_Level,Price,Weather_Condition,Seasonality\n"
              "2025-01-01,Rice,Groceries,3,10,50.5,Sunny,Winter\n"
              "2025-01-01,Rice,Groceries,8,9,50.5,Sunny,Winter\n"
              "2025-01-02,Rice,Groceries,,7,51,Rainy,Winter\n")
    seed = read_seed_csv(spark, [p])
    rows = sorted(seed.collect(), key=lambda r: r["row_seq"])
    assert [r["units_sold"] for r in rows] == [3, 8, None]
    daily = {r["sale_date"]: (r["sales"], r["inventory"], r["price"]) for r in HI.build_daily(seed).collect()}
    assert daily == {dt.date(2025, 1, 1): (3, 10, 50.5), dt.date(2025, 1, 2): (0, 7, 51.0)}


def test_long_seed_files_keep_every_line_in_order(spark, scratch):
    # two long seed files made up for the test
    paths = [os.path.join(scratch, f"{name}.csv") for name in "ab"]
    for k, path in enumerate(paths):
        _write(path, "Date,Product_Name,Category,Units_Sold,Inventory_Level,Price\n" + "".join(
            f"2025-01-01,P{k},Groceries,{i},10,5\n" for i in range(30_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")  # so that each file is read in several blocks
    try:
        rows = read_seed_csv(spark, paths).orderBy("row_seq").select("row_seq", "product_name", "units_sold").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [(r[1], r[2]) for r in rows] == [(f"P{k}", i) for k in (0, 1) for i in range(30_000)]
    assert len({r[0] for r in rows}) == 60_000


def test_white_space_of_every_kind_is_trimmed(spark):
    files = spark.createDataFrame([(1, dt.datetime(2025, 7, 1), "a.csv", ["Item\t", "\tQTY", "Cost\n"])],
                                  "upload_id long, uploaded_at timestamp, file_name string, headers array<string>")
    lines = spark.createDataFrame([(1, 2, ["Rice", "\t5", "7\r\n"]), (1, 3, ["\t", "5", "7"])], "upload_id long, line_no long, cells array<string>")
    clean = UP.clean_upload_lines(UP.normalize_upload_columns(files, lines))
    rows = {r["line_no"]: r for r in clean.collect()}
    assert (rows[2]["inventory"], rows[2]["price"]) == (5, 7.0)
    assert [r["reason"] for r in UP.upload_rejects(files, clean).collect()] == ["missing_product"]


def test_records_survive_any_split(spark, scratch):
    # cells made up for the test: line breaks, quotes, commas, backslashes and white space of every kind
    rng = random.Random(7)
    parts = ["a", "é日", " ", ",", '"', '""', "\n", "\r\n", "\r", "\\", '\\"', "x,y", "5", "\t", "1" * 90]
    want = {}
    for name in "pqr":
        rows = [["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(rng.randint(1, 4))] for _ in range(150)]
        want[name] = [["Item", "Qty", "Price", "Cat"]] + [r for r in rows if r != [""]]
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\r\n" if name == "q" else "\n").writerows([want[name][0], []] + rows)
    # quotes inside cells that do not begin with one are plain text
    want["s"] = [["Item", "Qty"], ['5" pipe', '3"'], ["a\nb", ' "c"'], ["d", ""]]
    _write(os.path.join(scratch, "s.csv"), '\ufeffItem,Qty\n5" pipe,3"\n\n"a\nb", "c"\nd,\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in ("97", "1000", size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            rows = csv_records(spark, [scratch]).select("file_path", "record_no", csv_cells(F.col("record"), 4).alias("cells")).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        for name, records in want.items():
            mine = sorted((r["record_no"], r["cells"]) for r in rows if r["file_path"].endswith(f"{name}.csv"))
            assert [n for n, _ in mine] == list(range(1, len(records) + 1))
            assert [[(c or "").lstrip("\ufeff") for c in cells] + [""] * (4 - len(cells)) for _, cells in mine] == [r + [""] * (4 - len(r)) for r in records]


def test_folder_import_names_files_and_missing_columns(spark, scratch):
    # stock sheets made up for the test
    for path, text in {"file=seed/part-0.csv": "Item,Qty,Price\nRice,1,2\n\n,3,4\n", "file=seed/part-1.csv": "Item,Qty,Price\nDal,5,x\n", "file=a b/0.txt": "Item,Cat\nOil,z\n",
                       "file=none/0.csv": ""}.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, path)), exist_ok=True)
        _write(os.path.join(scratch, path), text)
    rows, lacking = import_csv_folder(spark, scratch)
    found = sorted((r["file"], r["row_no"], r["product"], r["price"], r["inventory"], r["category"], r["reject_reason"]) for r in rows.fillna("", "product").collect())
    assert found == [("seed", 1, "Rice", 2.0, 1, "General", None), ("seed", 2, "", 4.0, 3, "General", "missing_product"), ("seed", 3, "Dal", 0.0, 5, "General", None)]
    assert [tuple(r) for r in lacking.collect()] == [("a b", ["price", "inventory"])]


def test_folder_import_parses_each_record_once_and_shuffles_only_records_of_several_lines(spark, scratch):
    # a stock sheet made up for the test
    os.makedirs(os.path.join(scratch, "file=seed"))
    _write(os.path.join(scratch, "file=seed", "0.csv"), 'Item,Qty,Price,Cat\nRice,1,2,Grain\n"Dal\nsplit",5,3,\n')
    rows, _ = import_csv_folder(spark, scratch)
    plan = rows._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("from_csv(") == 2  # records of one line, and of several
    assert plan.executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["row_no"], r["product"], r["category"]) for r in rows.collect()) == [(1, "Rice", "Grain"), (2, "Dal\nsplit", None)]
