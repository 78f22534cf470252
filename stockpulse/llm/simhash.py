"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints that differ in at most ``d`` bits are close in at least one part of
any partition of the 64 bits: if the thresholds ``t`` of the parts satisfy
``sum(t + 1) = d + 1``, some part differs in at most its own ``t`` bits.  So each
fingerprint probes every part with its own value and with all values up to ``t`` bits
away, and only fingerprints that own such a value are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.rows import ROW, carried, restored
from stockpulse.session import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Row v holds the eight bits of the byte v, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Shingles are ``shingle_words`` neighbouring words, repeats included, after A-Z became
    a-z; a shorter text is one shingle, and a text without words (or null) gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = (ends - 1)[min(shingle_words, len(words)) - 1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row`` and ``fingerprint`` (the 64 bits as a signed long) of every document.

    ``row`` is taken from ``documents``, or else numbers the rows anew.
    """

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(found.view(np.int64))], ["doc_id", "row", "fingerprint"])

    row = F.col(ROW) if ROW in documents.columns else F.monotonically_increasing_id()
    return documents.select(F.col("doc_id").cast("long"), row.alias("row"), "text").mapInArrow(
        of_batch, "doc_id long, row long, fingerprint long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bit positions in ``parts`` groups of about equal size, each of bits that vary together."""
    with np.errstate(invalid="ignore", divide="ignore"):
        alike = np.nan_to_num(np.abs(np.corrcoef(bits.T))) if len(bits) > 1 else np.zeros((64, 64))
    free, groups = list(range(64)), []
    for k in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < 64 // parts + (k <= 64 % parts):
            group.append(free.pop(int(np.argmax(alike[np.ix_(group, free)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    return sum(1 << b for b in bits)


def _near_share(values: np.ndarray, group: list[int], threshold: int) -> list[float]:
    """For 0 up to ``threshold`` bits, the share of the sample's pairs at most so far apart within ``group``."""
    own, counts = np.unique(values & np.uint64(_mask(group)), return_counts=True)
    pairs, shares = -float(len(values)), []
    for t in range(threshold + 1):
        for flips in combinations(group, t):
            other = own ^ np.uint64(_mask(flips))
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            pairs += float((counts * counts[at])[own[at] == other].sum())
        shares.append(max(pairs, 1.0) / max(1, len(values)) ** 2)
    return shares


def plan_probes(sample: np.ndarray, total: int, max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """The parts and their thresholds that cost least for ``total`` fingerprints, as (bit positions, threshold).

    For each number of parts, dynamic programming shares ``max_distance + 1`` among the parts.
    The cost of a part is its probes plus the pairs it lets through, estimated on ``sample``.
    The plan changes the work and never the result.
    """
    sample = np.unique(sample.astype(np.uint64))
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(2, max_distance + 2):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in correlated_parts(bits, parts):
            deepest = min(2, max_distance)
            shares = _near_share(sample, group, deepest)
            cost = [total * sum(comb(len(group), k) for k in range(t + 1)) + total ** 2 * shares[t] for t in range(deepest + 1)]
            grown = dict(plans)
            for used, (spent, chosen) in plans.items():
                for t, price in enumerate(cost):
                    if (now := used + t + 1) <= max_distance + 1 and spent + price < grown.get(now, (float("inf"),))[0]:
                        grown[now] = (spent + price, [*chosen, (group, t)])
            plans = grown
        best = min(best, plans.get(max_distance + 1, best), key=lambda plan: plan[0])
    return best[1]


def near_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE, sample_rows: int = 20_000) -> DataFrame:
    """Pairs ``a`` < ``b`` of the ``node``s whose ``fingerprint``s differ in at most ``max_distance`` bits.

    ``distinct`` has one row per fingerprint.  Up to ``sample_rows`` fingerprints go to the
    driver, to choose the parts and thresholds; all fingerprints are searched.
    """
    total = distinct.count()
    share = min(1.0, 1.2 * sample_rows / max(1, total))
    sample = distinct.select("fingerprint").sample(fraction=share, seed=SEED).limit(sample_rows).collect()
    plan = plan_probes(np.array([r[0] for r in sample], np.int64).view(np.uint64), total, max_distance)

    def long(bits: tuple[int, ...] | list[int]) -> str:
        return f"cast('{np.array([_mask(bits)], np.uint64).view(np.int64)[0]}' as bigint)"

    def keys(depths: list[int]) -> Column:
        return F.expr("explode(concat(" + ", ".join(
            f"transform(array({', '.join(long(f) for n in range(depth + 1) for f in combinations(group, n))}), "
            f"x -> named_struct('part', {k}, 'value', (fingerprint & {long(group)}) ^ x))"
            for k, ((group, _), depth) in enumerate(zip(plan, depths))) + "))").alias("key")

    owners = distinct.select(F.col("fingerprint").alias("theirs"), F.col("node").alias("b"), keys([0] * len(plan)))
    probes = distinct.select("fingerprint", F.col("node").alias("a"), keys([t for _, t in plan]))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("theirs"))) <= max_distance
    return probes.join(owners, (probes["key"] == owners["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def _linked(marked: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """The ``component`` of each ``fingerprint``, and the ``first`` row of each ``component``: that with the smallest ``doc_id``."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = written(marked.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")), "fingerprints")
    found = connected_components(near_pairs(distinct, max_distance))
    classes = distinct.join(found, "node", "left").select("fingerprint", "first", F.coalesce("component", "node").alias("component"))
    return classes.drop("first"), classes.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, null if they reach none.
    Copies share one fingerprint, which is searched once.  All texts without words are linked.
    """
    marked = written(fingerprints(documents.select("doc_id", "text"), shingle_words), "fingerprints")
    classes, firsts = _linked(marked, max_distance)
    named = classes.join(firsts, "component").select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` less near-duplicates: of each linked group, one row with the smallest ``doc_id`` stays.

    Null identifiers come last, and rows that share an identifier are told apart.
    """
    rows = carried(documents, "doc_id")
    _, firsts = _linked(written(fingerprints(rows, shingle_words), "fingerprints"), max_distance)
    return restored(rows.join(firsts.select(F.col("first.row").alias(ROW)), ROW, "left_semi"), documents.columns)
