"""Draw the documents that look most like a target collection, by importance resampling.

Words are hashed into buckets.  A bucket's gain says how much more common it is in the target than
in the documents, and a document's weight is its words' mean gain.  With Gumbel noise added, the
highest scores are a sample without replacement in proportion to the importance weights.

The cutoff between drawn and other documents is found without sorting all: every task gives the
median of its scores, and the median of these, weighted by what each task still has, parts the rest
such that at least a quarter of it is settled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.ranking import global_positions
from stockpulse.session import written

BUCKETS = 10_000
#: Words in UTF-8: digits, letters in lower case, and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Keys that one task sorts at a time.
RUN = 1_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A to Z in lower case; a null text has none."""
    return WORD.findall((text or b"").lower())


def buckets_of(words: list[bytes], longest: int) -> np.ndarray:
    """The bucket of every run of one to ``longest`` consecutive words, repeats included."""
    runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), np.uint32, len(runs)) % BUCKETS


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def bucket_totals(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                total += np.bincount(buckets_of(words_of(text), longest), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())])


def scored(documents: DataFrame, gain: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    A document without words has weight 0.  The noise depends on ``seed`` and ``doc_id`` only; a null ``doc_id`` counts as empty text there.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = words_of(text)
                found = buckets_of(words, longest)
                rows.append((len(words), len(found), int(gain[found].sum()) // max(1, len(found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    share = f"(conv(left(sha2(concat('{seed}:', coalesce(cast(doc_id as string), '')), 256), 8), 16, 10) + 0.5D) / 4294967296D"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.expr(f"weight + floor(-1000D * ln(-ln({share})))"))


def _medians(live: DataFrame, pivot: tuple[int, int] | None) -> list[tuple[int, int, int, int]]:
    """(side, rows, cost, id): the rows before (-1), at (0) and after (1) the pivot in each task, with the median key of each."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def medians() -> pa.RecordBatch:
            cost, number = (np.concatenate([b[i].to_numpy() for b in waiting]) for i in (0, 1))
            waiting.clear()
            side = np.ones(len(cost), int) if pivot is None else np.where(cost == pivot[0], np.sign(number - pivot[1]), np.sign(cost - pivot[0]))
            rows = []
            for one in np.unique(side):
                at = np.flatnonzero(side == one)
                middle = at[np.lexsort((number[at], cost[at]))[(len(at) - 1) // 2]]
                rows.append((int(one), len(at), int(cost[middle]), int(number[middle])))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["side", "n", "cost", "id"])

        for batch in batches:
            waiting += [batch] if len(batch) else []
            if sum(map(len, waiting)) >= RUN:
                yield medians()
        if waiting:
            yield medians()

    return [tuple(r) for r in live.mapInArrow(split, "side long, n long, cost long, id long").collect()]


def cutoff(keys: DataFrame, place: int) -> tuple[int, int]:
    """The ``place``-th smallest (``cost``, ``id``) of ``keys``, which holds at least so many rows.

    Each pass reads only keys that are still in question.  They are stored anew when a sixteenth is left, so all
    passes together read little more than the first few.  The driver gets one median for each task and side, or for each million keys.
    """
    live, stored = keys, None
    side = _medians(live, None)
    while True:
        total, passed = sum(n for _, n, _, _ in side), 0
        for _, n, *pivot in sorted(side, key=lambda r: r[2:]):
            passed += n
            if 2 * passed >= total:
                break
        found = _medians(live, tuple(pivot))
        before, equal = (sum(r[1] for r in found if r[0] == s) for s in (-1, 0))
        if before < place <= before + equal:
            return tuple(pivot)
        sign, way = (-1, "<") if place <= before else (1, ">")
        place -= 0 if sign < 0 else before + equal
        side = [r for r in found if r[0] == sign]
        live = live.filter(f"cost {way} {pivot[0]} or cost = {pivot[0]} and id {way} {pivot[1]}")
        stored = stored or total
        if sum(r[1] for r in side) * 16 < stored:
            live, stored = written(live, "undecided"), None


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; those not drawn have no rank.

    Drawn are the ``percent`` highest scores of the documents with at least ``least_words`` words, rounded down; equal
    scores go by the smaller ``doc_id``, null last.  ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``.
    """
    gain = gains(bucket_totals(documents, longest), bucket_totals(target, longest))
    rows = written(scored(documents, gain, longest), "scored").withColumn("cost", -F.col("score")).withColumn(
        "id", F.expr(f"coalesce(doc_id, {2 ** 63 - 1})"))
    able = rows.filter(f"n_words >= {least_words}")
    places = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not places:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    cost, number = cutoff(able.select("cost", "id"), places)
    drawn = F.expr(f"n_words >= {least_words} and (cost < {cost} or cost = {cost} and id <= {number})")
    ranked = global_positions(rows.filter(drawn).select(*columns, F.struct("cost", "id").alias("key")), "key", "rank")
    # Repeated rows can share the last place; only as many are drawn as there are places.
    ranked = ranked.select(*columns, F.expr(f"if(rank <= {places}, rank, null)").alias("rank"))
    return ranked.unionByName(rows.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
