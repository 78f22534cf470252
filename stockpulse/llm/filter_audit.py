"""How filters of documents interact: what each removes, alone and after the others, in every order.

With five filters there are 32 sets of filters to apply.  Each document becomes a word of 32 bits, one
for each set, which is on if the document survives that set.  The number of documents that survive
each set, counted bit by bit over all words, answers every question on orders and overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import written

FILTERS = "ABCDE"
#: For each filter, the word of the sets that it is not in: what a document that fails it survives.
WITHOUT = (0x55555555, 0x33333333, 0x0F0F0F0F, 0x00FF00FF, 0x0000FFFF)
GROUP = ["part", "good", "toxic"]


def checked_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the language), ``good``, ``toxic`` and, as ``A`` to ``E``, which filters each document fails.

    A: fewer than 100 words.  B: under 80% of the words differ.  C: over 10% of the characters are capitals
    A to Z.  D: holds one of ``#$%&*|``.  E: has the text of a document with a smaller ``doc_id``.

    Null texts and languages count as empty.  A null ``doc_id`` comes after all others and has no labels, and rows
    with equal ``doc_id`` do not make each other fail E.  Of repeated labels, any that is 1 counts.
    """
    facts = documents.select("doc_id", F.expr("coalesce(lang, '')").alias("part"), F.expr("coalesce(text, '')").alias("text")).withColumn(
        "words", F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"))
    facts = written(facts.select(
        "doc_id", "part", F.expr("unhex(sha2(text, 256))").alias("digest"),
        F.expr("size(words) < 100").alias("A"),
        F.expr("100L * size(array_distinct(words)) < 80L * size(words)").alias("B"),
        F.expr("100L * (char_length(text) - char_length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 10L * char_length(text)").alias("C"),
        F.expr("text rlike '[#$%&*|]'").alias("D")), "checked")
    # One row per text, found by minima; joined by document, so that a text with very many copies does not meet in one task.
    first = facts.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    return facts.join(first, F.expr("digest = first_digest and doc_id <=> first_id"), "left").join(marks, "doc_id", "left").select(
        "part", *[F.expr(f"coalesce({c}, false)").alias(c) for c in ("good", "toxic")], *"ABCD", F.expr("first_digest is null").alias("E"))


def add_words(planes: list[np.ndarray], words: np.ndarray) -> list[np.ndarray]:
    """``planes`` with ``words`` counted in; a bit that is on in plane p stands for 2**p documents.

    Three words of a plane become one there and one in the next: their sum without carry, and the carries.
    So every plane ends with two words at most.
    """
    out, carried = [], [words]
    for plane in range(len(planes) + 65):
        line = np.concatenate(carried + planes[plane:plane + 1])
        carried = [line[:0]]
        while len(line) > 2:
            a, b, c = line[:len(line) // 3 * 3].reshape(3, -1)
            carried.append(a & b | (a ^ b) & c)
            line = np.concatenate([a ^ b ^ c, line[len(line) // 3 * 3:]])
        out.append(line)
        if plane + 1 >= len(planes) and not any(map(len, carried)):
            break
    return out


def bit_counts(planes: list[np.ndarray]) -> list[int]:
    """For each of the 32 bits, the number of counted words that have it on."""
    return [sum((1 << p) * int((line >> np.uint32(bit) & np.uint32(1)).sum()) for p, line in enumerate(planes)) for bit in range(32)]


def survivors(checked: DataFrame) -> DataFrame:
    """``part``, ``good``, ``toxic`` and ``survivors``: documents that survive each set of filters, by the set's number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple, list[np.ndarray]] = {}
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(GROUP, use_threads=False).aggregate([("word", "list")])
            for *group, words in zip(*[groups[c].to_pylist() for c in GROUP], groups["word_list"].combine_chunks()):
                planes[tuple(group)] = add_words(planes.get(tuple(group), []), words.values.to_numpy().astype(np.uint32))
        columns = list(zip(*[(*group, bit_counts(p)) for group, p in planes.items()])) or [(), (), (), ()]
        kinds = [pa.string(), pa.bool_(), pa.bool_(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*GROUP, "survivors"])

    word = " & ".join(f"if({name}, {sets}L, {2 ** 32 - 1}L)" for name, sets in zip(FILTERS, WITHOUT))
    counted = checked.select(*GROUP, F.expr(word).alias("word")).mapInArrow(count, "part string, good boolean, toxic boolean, survivors array<long>")
    return counted.groupBy(*GROUP).agg(F.array(*[F.sum(F.col("survivors")[s]) for s in range(32)]).alias("survivors"))


def interactions(checked: DataFrame) -> DataFrame:
    """One row per part, order of the five filters, and step, with what the step's filter removes there.

    ``kept`` and ``removed`` count the documents after and at the step, ``redundant`` those that fail the filter but went
    earlier, ``unique_fails`` those that fail it alone, ``good_lost`` and ``toxic_lost`` the labelled ones among the removed.
    ``shapley`` is the filter's ``removed`` summed over all orders.
    """
    def of(rows: str, name: str) -> F.Column:
        return F.array(*[F.sum(F.expr(f"if({rows}, survivors[{s}], 0L)")) for s in range(32)]).alias(name)

    parts = survivors(checked).groupBy("part").agg(of("true", "n"), of("good", "n_good"), of("toxic", "n_toxic"))
    orders = ", ".join(f"'{''.join(p)}'" for p in permutations(FILTERS))
    steps = parts.withColumn("filter_order", F.explode(F.expr(f"array({orders})"))).withColumn("step", F.explode(F.expr("sequence(1, 5)")))
    own = "shiftleft(1, ascii(substring(filter_order, {}, 1)) - 65)"
    steps = steps.withColumn("own", F.expr(own.format("step"))).withColumn(
        "before", F.expr(f"aggregate(sequence(1, 5), 0, (sets, i) -> if(i < step, sets | {own.format('i')}, sets))"))
    # A set of s other filters comes before this one in s! * (4 - s)! orders.
    shapley = """aggregate(sequence(0, 31), 0L, (total, s) -> if((s & own) = 0,
        total + element_at(array(24, 6, 4, 6, 24), bit_count(s) + 1) * (n[s] - n[s | own]), total))"""
    return steps.select(
        "part", "filter_order", "step", F.expr("n[before | own]").alias("kept"), F.expr("n[before] - n[before | own]").alias("removed"),
        F.expr("n[0] - n[own] - n[before] + n[before | own]").alias("redundant"), F.expr("n[31 - own] - n[31]").alias("unique_fails"),
        F.expr("n_good[before] - n_good[before | own]").alias("good_lost"), F.expr("n_toxic[before] - n_toxic[before | own]").alias("toxic_lost"),
        F.expr(shapley).alias("shapley"))
