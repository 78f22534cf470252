"""CSV files as tables: stock sheets, seed files, and whole folders of both.

Every file has its own header, so files are read as text.  A quoted cell may hold line breaks,
and one file may be read in many blocks, so a block cannot know by itself whether it begins
inside a quoted cell.  Each line therefore says where it ends for either beginning, each block
says the same for all its lines, and a scan over a file's blocks finds the true beginnings.
Only the lines of records that span several lines are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.functions.text import parse_day, parse_number
from stockpulse.operators.uploads import files_lacking_columns, header_positions, named_cells, normalize_upload_columns, typed_lines
from stockpulse.session import written

# The rest of a quoted cell up to its closing quote, in which "" stands for a quote.
QUOTED = '[^"]*+(?:""[^"]*+)*+'
# Whole cells, each with its comma.  A quote opens a quoted cell only where the cell begins.
CELLS = f'(?:(?:"{QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
OPENS = rf'^{CELLS}"{QUOTED}\z'
STAYS_OPEN = rf'^{QUOTED}(?:\z|"[^,]*+,{CELLS}"{QUOTED}\z)'
BLANK = r'^(?:"")?\r?\z'


def _begins_inside(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """``rows`` with ``if_closed`` and ``if_open``: is each row's beginning inside quotes, if its group begins outside or inside?

    ``closed_to`` and ``open_to`` say whether a row that begins outside or inside quotes ends inside.  Rows where both
    agree fix what follows; of those since, only the ones that turn one into the other count.
    """
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.count_if(F.expr("closed_to and not open_to")).over(earlier)
    fixed = F.last(F.expr("if(closed_to = open_to, struct(closed_to as inside, turns), null)"), ignorenulls=True).over(earlier)
    since = "if(fixed is null, (turns % 2 = 1) <> {}, ((turns - fixed.turns) % 2 = 1) <> fixed.inside)"
    return rows.withColumn("turns", turns).withColumn("fixed", fixed).withColumns(
        {"if_closed": F.expr(since.format("false")), "if_open": F.expr(since.format("true"))}).drop("turns", "fixed")


def csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_path``, ``file_time``, ``record_no``, ``line_no`` and ``record``, the text of each record that is not blank.

    Records count from 1 in each file, which is the header; ``line_no`` is the line on which a record begins.  The text keeps line
    breaks inside quotes as they are.  A quote that is never closed takes the rest of its file into one cell.
    """
    block = ["file_path", "block"]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("read"),
        F.expr("instr(value, '\"') > 0").alias("quotes")).withColumns({
            "blank": F.col("value").rlike(BLANK),
            "closed_to": F.col("quotes") & F.col("value").rlike(OPENS), "open_to": ~F.col("quotes") | F.col("value").rlike(STAYS_OPEN)})
    so_far = Window.partitionBy(*block).orderBy("read").rowsBetween(Window.unboundedPreceding, 0)
    lines = written(_begins_inside(lines, block, "read").withColumns({
        "line": F.count("*").over(so_far),
        "records_if_closed": F.count_if(F.expr("not if_closed and not blank")).over(so_far),
        "records_if_open": F.count_if(F.expr("not if_open and not blank")).over(so_far)}), "csv_lines")

    last = F.max_by(F.struct("line", "records_if_closed", "records_if_open", F.expr("if(if_closed, open_to, closed_to)").alias("closed_to"),
                             F.expr("if(if_open, open_to, closed_to)").alias("open_to")), "read")
    blocks = _begins_inside(lines.groupBy(*block).agg(last.alias("last")).select(*block, "last.*"), ["file_path"], "block")
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, the small table has a known size, and lines meet it without being shuffled.
    blocks = written(blocks.select(*block, F.col("if_closed").alias("open"), F.coalesce(F.sum("line").over(before), F.lit(0)).alias("lines_before"),
                           F.coalesce(F.sum(F.expr("if(if_closed, records_if_open, records_if_closed)")).over(before), F.lit(0)).alias("records_before")), "csv_blocks")

    lines = lines.join(blocks, block).select(
        *block, "file_time", "read", "value", "blank", (F.col("lines_before") + F.col("line")).alias("line_no"),
        F.expr("records_before + if(open, records_if_open, records_if_closed)").alias("record_no"),
        F.expr("if(open, if_open, if_closed)").alias("inside"),
        F.expr("if(if(open, if_open, if_closed), open_to, closed_to)").alias("ends_inside"))
    key = ["file_path", "file_time", "record_no"]
    whole = lines.filter("not inside and not ends_inside and not blank").select(*key, "line_no", F.col("value").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    spread = lines.filter("inside or ends_inside").groupBy(*key).agg(F.min("line_no").alias("line_no"), pieces.alias("pieces")).select(
        *key, "line_no", F.expr("array_join(pieces.value, '\n')").alias("record"))
    return whole.unionByName(spread)


def csv_cells(record: Column, width: int) -> Column:
    """The first ``width`` cells of a record; empty cells read null, and those at its end are left out.

    Each step takes the one before as a lambda's argument, which is computed once.  Written in place, the parsing would
    run again for every cell.
    """
    columns = [f"c{i}" for i in range(width)]
    text = F.regexp_replace(record, r"\r\z", "")
    row = F.from_csv(text, ", ".join(f"{c} string" for c in columns), {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "maxColumns": str(width + 1)})
    cells = F.transform(F.array(row), lambda r: F.array(*[F.nullif(r[c], F.lit("")) for c in columns]))
    return F.transform(cells, lambda found: F.slice(
        found, 1, F.array_max(F.transform(found, lambda c, i: F.when(c.isNull(), 0).otherwise(i + 1)))))[0]


def _sheets(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``headers`` of each file, and ``cells`` of each data record, as many as the longest header has at most."""
    headers = written(records.filter("record_no = 1").withColumn("record", F.regexp_replace("record", "^\ufeff", "")), "csv_headers")
    width = headers.agg(F.max(F.size(F.split("record", ",")))).first()[0] or 1
    return (headers.select("file_path", "file_time", csv_cells(F.col("record"), width).alias("headers")),
            records.filter("record_no > 1").select("file_path", "record_no", "line_no", csv_cells(F.col("record"), width).alias("cells")))


def read_upload_csv(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(upload_files, upload_lines)`` from headered CSV files.

    ``upload_id`` is a 64-bit hash of the file path and ``uploaded_at`` the
    file's modification time, which orders the uploads.
    """
    headers, body = _sheets(csv_records(spark, paths))
    files = headers.select(
        F.xxhash64("file_path").alias("upload_id"), F.col("file_time").alias("uploaded_at"),
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"), "headers")
    return files, body.select(F.xxhash64("file_path").alias("upload_id"), "line_no", "cells")


def read_seed_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Seed history rows (the ``store_history`` shape) from headered CSV files.

    Headers are mapped with the same aliases as uploads; ``row_seq`` follows
    file order (files by path, then lines).  Bad numbers read NULL here and
    become 0 where the daily table is built.
    """
    files, body = read_upload_csv(spark, paths)
    norm = normalize_upload_columns(files, body)
    # One row per file: where its lines begin in the order of all files.
    before = Window.orderBy("file_name", "upload_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.join(body.groupBy("upload_id").agg(F.max("line_no").alias("n")), "upload_id").select(
        "upload_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    seq = norm.join(starts, "upload_id").withColumn("row_seq", F.col("start") + F.col("line_no"))

    def number(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.trim(F.col(c)) != ""), parse_number(F.col(c)))

    return seq.select(
        F.col("row_seq").cast("long"),
        parse_day(F.col("sale_date")).alias("sale_date"),
        F.col("product").alias("product_name"),
        "category",
        number("sales").try_cast("long").alias("units_sold"),
        number("inventory").try_cast("long").alias("inventory_level"),
        number("price").alias("price"),
    )


def import_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all CSV files in ``folder``, and the files that lack a required column, with its name.

    Each file is a sub-folder ``file=<name>`` that holds one part or several numbered ones, each with a header.  A row
    keeps its ``file`` and ``row_no``, its place among the file's data records, blank lines not counted.
    """
    headers, body = _sheets(csv_records(spark, [folder]))
    name = F.expr("url_decode(replace(substring_index(element_at(split(file_path, '/'), -2), '=', -1), '+', '%2B'))")
    # Headers belong to parts; rows count on from part to part.
    order = Window.partitionBy("file").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = body.groupBy("file_path").agg(F.count("*").alias("n"))
    parts = written(headers.join(sizes, "file_path", "left").withColumn("file", name).select(
        "file_path", "file", "file_time", "headers", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("rows_before")), "csv_parts")
    files = parts.select(F.col("file_path").alias("upload_id"), F.col("file_time").alias("uploaded_at"), "headers")
    lines = body.select(F.col("file_path").alias("upload_id"), F.col("record_no").alias("line_no"), "cells")
    rows = typed_lines(named_cells(written(header_positions(files), "csv_positions"), lines).filter("file_ok"))
    placed = rows.join(parts.select(F.col("file_path").alias("upload_id"), "file", "rows_before"), "upload_id").select(
        "file", (F.col("rows_before") + F.col("line_no") - 1).alias("row_no"), "product", "price", "inventory", "category", "expiry_date",
        "sale_date", "sales", "reject_reason")
    lacking = files_lacking_columns(files).join(parts.select(F.col("file_path").alias("upload_id"), "file"), "upload_id")
    return placed, lacking.select("file", "missing").distinct()
