"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source, document after document, are packed into blocks of
``BLOCK_WORDS``.  A source fills as many slots of the mixture as its target needs.  A
pseudorandom permutation of its block numbers, another for each seed, source and pass, says
which block a slot takes, so no block comes twice before all came once.  Every slot draws its output shard; the number of
slots that a shard gets from each source is therefore a multinomial draw, while the
totals of the sources stay on target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.rows import ROW, carried, restored
from stockpulse.session import written

SPACE = r"\\x20\\x09-\\x0D"
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 256
#: Rounds of the permutation of block numbers.
ROUNDS = 24


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   most_passes: float = 2.0) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``source_id`` and ``target``, in words.

    Sources in code-point order, null last, take ``weights`` in turn.  They share
    ``total_share`` times all words by weight; a target stops at ``most_passes`` times its
    source's size, and what it leaves is shared again among the others.  The table has one
    row per source; each round sends two sums to the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = written(sizes.withColumn("source_id", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))), "sources")
    most = most_passes * F.col("source_size")
    wanted = total_share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        row = table.agg(F.count_if(most <= level * F.col("weight")), F.sum(F.when(most <= level * F.col("weight"), most)),
                        F.sum(F.when(most > level * F.col("weight"), F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (wanted - (row[1] or 0)) / row[2])
    return table.withColumn("target", F.least(most, level * F.col("weight"))).drop("weight")


def positions(documents: DataFrame, rows_per_bucket: int = 2_000) -> DataFrame:
    """``doc_id``, ``_row``, ``source``, ``size`` in words, and ``start``, the words of its source before the document.

    ``_row`` is taken from ``documents``, or else numbers the rows anew.

    The running sum is taken in two steps, within buckets and over the sums of buckets, so
    that a source with most of the documents is spread over many tasks.
    """
    row = F.col(ROW) if ROW in documents.columns else F.monotonically_increasing_id()
    sized = written(documents.select("doc_id", row.alias(ROW), "source", F.expr(
        f"cast(coalesce(regexp_count(text, '[^{SPACE}]+'), 0) as bigint)").alias("size")), "sizes")
    buckets = 1 + sized.count() // rows_per_bucket
    sized = sized.withColumn("bucket", F.expr(f"pmod(xxhash64(coalesce(doc_id, {ROW})), {buckets})"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "bucket").orderBy("doc_id", "size", ROW).rowsBetween(Window.unboundedPreceding, -1)
    inside = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return inside.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))).select(
        "doc_id", ROW, "source", "size", (F.col("offset") + F.col("inside")).alias("start"))


def draw_slots(targets: DataFrame, shards: int = 64, seed: int = 11, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per slot of the mixture: ``source_id``, ``slot``, ``shard``, ``pass``, ``block`` and ``words``.

    ``words`` is how many words, from its first, the slot takes of the block: all, but for
    the slot in which a source reaches its target.  The last, short block of a source comes
    last in each pass.
    """
    per_row = 10_000
    plan = targets.filter("source_size > 0 and target >= 1").selectExpr(
        "source_id", "source_size", "cast(round(target) as bigint) as target",
        f"(source_size + {block_words - 1}) div {block_words} as blocks").withColumn("slots", F.expr(
            f"(target div source_size) * blocks + (target % source_size + {block_words - 1}) div {block_words}"))
    runs = plan.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {per_row})"))).repartition("source_id", "run")
    slots = runs.withColumn("slot", F.explode(F.expr(
        f"sequence(run * {per_row}, least(slots, (run + 1) * {per_row}) - 1)"))).selectExpr(
        "*", "slot div blocks as pass", "slot % blocks as step")
    # Each round pairs the numbers below the last block's by a key, and a hash of each pair says whether its two numbers swap.
    return slots.withColumn("block", F.expr(f"""
        if(step = blocks - 1, step, aggregate(
            transform(sequence(1, {ROUNDS}), i -> named_struct('i', i, 'key', pmod(xxhash64({seed}, source_id, pass, i), blocks - 1))), step,
            (x, r) -> if(xxhash64({seed}, source_id, pass, r.i, greatest(x, pmod(r.key - x, blocks - 1))) % 2 = 0, x, pmod(r.key - x, blocks - 1))))""")).selectExpr(
        "source_id", "slot", f"pmod(xxhash64({seed}, source_id, slot), {shards}) as shard", "pass", "block",
        f"""least({block_words}, source_size - block * {block_words},
                  target - pass * source_size - step * {block_words}) as words""")


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = 64, seed: int = 11,
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the pieces of them that the mixture takes.

    The first table has ``doc_id``, ``_row``, ``source``, ``size``, ``start``, ``source_id``,
    ``source_size`` and ``target``.  The second has a row for each run of words taken:
    ``_row``, ``source_id``, ``start``, ``shard``, ``slot``, ``pass``, ``first_word`` (from 0) and
    ``n_words``.  Null texts have no words; a null source is a source of its own.
    """
    placed = written(positions(documents), "positions")
    targets = written(source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "sources")
    known = targets.withColumnRenamed("source", "_source")
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    parts = placed.filter("size > 0").select(ROW, "source_id", "start", "size", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
    # Spark takes the slots for as small as the table of sources and would broadcast them.
    drawn = parts.join(draw_slots(targets, shards, seed, block_words).hint("merge"), ["source_id", "block"])
    taken = drawn.withColumn("first_word", F.expr(f"greatest(0, block * {block_words} - start)")).withColumn(
        "n_words", F.expr(f"least(size, block * {block_words} + words - start) - first_word")).filter("n_words > 0")
    return placed, taken.select(ROW, "source_id", "start", "shard", "slot", "pass", "first_word", "n_words")


def words_taken(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per document ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and ``taken`` words, repeats counted."""
    placed, pieces = mix(documents.select("doc_id", "source", "text"), weights)
    counted = placed.select("doc_id", ROW, "size", "source_size", "target", F.lit(0).cast("long").alias("n")).unionByName(
        pieces.select(ROW, F.col("n_words").alias("n")), allowMissingColumns=True)
    return counted.groupBy(ROW).agg(
        F.max("doc_id").alias("doc_id"), F.max("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"),
        F.sum("n").alias("taken")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``documents`` as the mixture has them: a row for each pass that takes words of a document.

    ``text`` holds the words taken, in their order and with the white space after each, and
    ``n_chars``, if there is one, is counted anew.  Documents of which nothing is taken go.
    Rows count one by one, also if their ``doc_id`` is null or repeated.
    """
    rows = carried(documents, "doc_id", "source")
    _, pieces = mix(rows, weights)
    runs = pieces.groupBy(ROW, "pass").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_runs"), F.sum("n_words").alias("_taken"))
    joined = rows.join(runs, ROW).withColumn("text", F.expr(rf"""
        if(_taken = regexp_count(text, '[^{SPACE}]+'), text,
           array_join(flatten(transform(_runs, r ->
               slice(regexp_extract_all(text, '[^{SPACE}]+[{SPACE}]*', 0), cast(r.first_word + 1 as int), cast(r.n_words as int)))), ''))"""))
    return restored(joined, documents.columns, recount=True)
