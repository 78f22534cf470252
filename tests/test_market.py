"""Basket affinity and reach, competitor position and heavy hitters against exact counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from stockpulse.operators import ledger as LG
from stockpulse.operators import market as M


def _top_partners(baskets):
    pairs = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    partners = defaultdict(list)
    for (a, b), n in pairs.items():
        if n >= 2:
            partners[a].append((-n, b))
            partners[b].append((-n, a))
    return {(p, i + 1, b, -n) for p, lst in partners.items() for i, (n, b) in enumerate(sorted(lst)[:2])}


def test_related_products_brute_force(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/basket_lines.parquet")
    baskets = defaultdict(set)
    for r in lines.select("basket_id", "product_name").collect():
        baskets[r[0]].add(r[1])
    expected = _top_partners(baskets)
    for large in (1000, 6, 2, 0):
        assert {tuple(r) for r in M.related_products(lines, large=large).collect()} == expected


def test_a_basket_with_a_third_of_all_rows_forms_no_pairs(spark):
    rng = random.Random(8)
    baskets = {1: {f"P{i}" for i in range(900)}, 2: {f"P{i}" for i in range(0, 900, 7)}, 3: {f"P{i}" for i in range(300)}}
    baskets |= {i: {f"P{rng.randint(0, 999)}" for _ in range(3)} | {"P5"} for i in range(4, 500)}
    lines = spark.createDataFrame([(b, p) for b, items in baskets.items() for p in items], "basket_id long, product_name string")
    assert {tuple(r) for r in M.related_products(lines, large=100).collect()} == _top_partners(baskets)


def test_basket_reach_bounds(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.1/basket_lines.parquet")
    pairs = lines.select("product_name", "basket_id").distinct()
    true = {r[0]: r[1] for r in pairs.groupBy("product_name").count().collect()}
    est = {r["product_name"]: r["est_baskets"] for r in M.approx_basket_reach(lines).collect()}
    assert set(est) == set(true)
    within5 = sum(abs(est[p] - n) <= 0.05 * n for p, n in true.items())
    assert within5 >= 0.99 * len(true)
    assert all(abs(est[p] - n) <= 0.15 * n for p, n in true.items())
    assert all(est[p] == n for p, n in true.items() if n < 100)


def test_market_position(spark):
    # competitor quotes made up for the test
    feats = spark.createDataFrame([("A", 110.0), ("B", 80.0), ("C", 10.0)], "product string, current_price double")
    d = dt.date
    quotes = spark.createDataFrame(
        [("A", "x", d(2025, 1, 1), 50.0), ("A", "x", d(2025, 2, 1), 100.0), ("A", "x", d(2025, 2, 1), 100.0),
         ("A", "y", d(2025, 1, 1), 100.0), ("A", "y", d(2025, 3, 1), None), ("B", "x", d(2025, 1, 1), 100.0)],
        "product_name string, competitor string, quote_date date, price double")
    got = {r["product"]: tuple(r)[1:] for r in M.market_position(feats, quotes).collect()}
    assert got == {"A": (2, 100.0, 10.0, "Market Aligned"), "B": (1, 100.0, -20.0, "Budget / Underpriced"),
                   "C": (0, None, None, None)}


def test_heavy_hitters_exact_shares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pos = spark.read.parquet(f"{root}/pos_transactions.parquet")
    pm = spark.read.parquet(f"{root}/product_master.parquet")
    sales = LG.ledger_entries(pos, pm).where("transaction_type = 'SALE'")
    units = {r[0]: -r[1] for r in sales.groupBy("product_name").agg({"signed_quantity": "sum"}).collect()}
    total = sum(units.values())
    got = {r["product_name"]: r["est_units"] for r in LG.heavy_hitters(pos, pm).collect()}
    must = {p for p, u in units.items() if u >= 0.01 * total}
    may = {p for p, u in units.items() if u >= 0.009 * total}
    assert must <= set(got) <= may
    assert all(abs(got[p] - units[p]) <= 0.001 * total for p in got)
