"""Resampling, exact vector search and the filter audit, against plain versions over small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np

from stockpulse.llm import exact_search, filter_audit, resampling

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "Mi", "nu", "é") for b in ("x1", "ra", "to", "sé", "日")]


def sentences(n: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, rng.integers(1, 60), p=np.arange(1, 31) / 465)) for _ in range(n)]


def test_resampling_equals_a_sort_of_all_scores(spark):
    texts = sentences(300, 1) + [None, "", "-- !!", "ÀB c_d\n" * 3000]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(7, texts[7], "own"), (None, texts[8], "own")]
    target = [" ".join(WORDS[:9])] * 4 + [None, ""]

    def words(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    def totals(of):
        return Counter(crc32(w.encode()) % 10_000 for t in of for w in words(t))

    source, wanted = totals([r[1] for r in rows]), totals(target)
    s_all, t_all = sum(source.values()), sum(wanted.values())
    want = []
    for i, text, _ in rows:
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
                for b in (crc32(w.encode()) % 10_000 for w in words(text))]
        weight = math.floor(sum(gain) / len(gain)) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(gain), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[:len(able) // 10]):
        row[4] = rank + 1
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(str, map(list, found))) == sorted(map(str, want))
    empty = frame.limit(0)
    assert resampling.resample(empty, empty).count() == 0
    assert {r["rank"] for r in resampling.resample(frame.filter("doc_id = 1"), empty).collect()} == {None}


def test_cutoff_is_the_key_at_each_place(spark):
    rng = np.random.default_rng(3)
    keys = [(int(c), int(i)) for i, c in enumerate(rng.integers(0, 9, 500))] + [(4, 4)] * 200
    frame = spark.createDataFrame(keys, "cost long, id long").repartition(7).cache()
    for place in (2, 350, 700):
        assert resampling.cutoff(frame, place) == sorted(keys)[place - 1]


def test_longer_runs_of_words_are_features():
    assert resampling.buckets_of([b"a", b"b", b"c"], 2).tolist() == [crc32(x) % 10_000 for x in (b"a", b"b", b"c", b"a b", b"b c")]


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = np.cumsum(rng.normal(size=(500, 19)), axis=1)  # neighbouring components are alike, so that coarse bounds count
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [
        (900, None, 0), (950, [float("nan")] * 19, 0), (1000, [None] * 19, 0), (1050, [1e6, -2.0], 0), (1051, [3.0, 1.0], 0), (1100, [], 0), (50, vectors[50].tolist(), 0)]
    table = exact_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int"), "vec_id", "embedding")
    whole = np.floor(256 * vectors).astype(np.int64)
    scores = whole @ whole.T
    want = {(1050, 1, 1051, 256_000_000 * 768 - 512 * 256), }
    for q in range(0, 500, 50):
        others = np.delete(np.arange(500), q)
        want |= {(q, r + 1, int(i), int(scores[q, i])) for r, i in enumerate(others[np.lexsort((others, -scores[q, others]))[:5]])}
    for size in (700, 2_000_000):
        found = exact_search.top_products(table, table.filter("id % 50 = 0"), block_components=size)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert exact_search.top_products(table.limit(0), table.limit(0)).count() == 0


def test_bounds_are_never_below_the_product():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-900, 900, (40, 37)), rng.integers(-900, 900, (30, 37))
    bounds = [exact_search.statistics(a, n) @ exact_search.statistics(b, n).T for n in exact_search.SEGMENTS]
    assert all((bound + 1e-3 >= a @ b.T).all() for bound in bounds)


def test_filter_audit_equals_applying_every_order(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", "A" * 900 + long, "a b " * 80, "A B " * 80 + "|", None, "", " \n", "short", long.upper(), long + " x", "x " * 40_000]
    rows = [(i, t, ("en", "de", None)[i % 3], "own") for i, t in enumerate(texts * 2)] + [(None, long, "en", "own"), (None, "alone", "en", "own"), (0, long, "en", "own")]
    marks = [(i, int(i % 2), int(i % 5 == 0), 1) for i in range(0, 26, 2)] + [(1, None, None, 1), (3, 1, 0, 1), (3, 1, 1, 1)]
    good = {i for i, q, _, _ in marks if q == 1}
    toxic = {i for i, _, t, _ in marks if t == 1}

    def fails(number, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((other or "") == text and i is not None and (number is None or i < number) for i, other, _, _ in rows)
        return {f for f, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), earlier)) if failed}

    checked = [(i, lang or "", fails(i, t)) for i, t, lang, _ in rows]
    want, shapley = {}, Counter()
    for part in ("en", "de", ""):
        for order in map("".join, permutations("ABCDE")):
            left, gone = [c for c in checked if c[1] == part], []
            for step, name in enumerate(order, 1):
                out = [c for c in left if name in c[2]]
                left = [c for c in left if name not in c[2]]
                shapley[part, name] += len(out)
                want[part, order, step] = [len(left), len(out), sum(name in c[2] for c in gone), sum(c[1] == part and c[2] == {name} for c in checked),
                                           sum(c[0] in good for c in out), sum(c[0] in toxic for c in out)]
                gone += out
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").repartition(3)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int, A int")
    found = filter_audit.interactions(filter_audit.checked_documents(documents, labels)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == {k: v + [shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert len(found) == len(want)
    assert filter_audit.interactions(filter_audit.checked_documents(documents.limit(0), labels.limit(0))).count() == 0


def test_planes_count_every_bit():
    rng = np.random.default_rng(6)
    planes, words = [], []
    for n in (0, 1, 2, 3, 500, 7):
        words.append(rng.integers(0, 2 ** 32, n, dtype=np.uint32))
        planes = filter_audit.add_words(planes, words[-1])
        assert all(len(line) <= 2 for line in planes)
    every = np.concatenate(words)
    assert filter_audit.bit_counts(planes) == [int((every >> np.uint32(b) & 1).sum()) for b in range(32)]
