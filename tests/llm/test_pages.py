"""Web archives, page texts, chat rendering and neighbour search on small rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np

from stockpulse.llm import chat, html_text, neighbours, warc


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a.b/", long), (5, "http://a.b/\r\nx y", long), (3, None, long), (7, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", captures_per_file=2)
    rows = {r["record_id"]: r for r in warc.transactions(warc.read_archives(spark, f"{scratch}/w")).collect()}
    assert len(rows) == len(pages)
    for i, _, page in pages:
        row, payload = rows[f"urn:page:{i}:capture"], (page or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["refers_to"] == ("urn:page:5:capture" if i in (1, 3) else None)
        assert len(row["requests"]) == len(row["metadata"]) == 1
        assert bytes(row["payload"]) == (b"" if i in (1, 3) else payload)


def test_main_text():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><main><article><header><h1>Title &amp; more</h1></header><p>One <b>two</b>
        three<br>four<p>Five</article><div id="comments"><p>A reader said something long about it.</p></div></main>
        <aside>More</aside><form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nOne two three four\nFive"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<br>") == ""
    assert html_text.main_text("plain text without any markup") == "plain text without any markup"


def test_layout_names_and_empty_drawings_keep_the_article():
    article = "<article><h1>Title</h1><p>One two three four five six seven.</p></article>"
    rest = '<div class="sidebar-left"><article>Read this too</article></div><div class="site-footer">Imprint</div><div id="comments-area">Nice</div>'
    for name in ("content has-sidebar", "comments-open", "content-sidebar-wrap", "page--with-sidebar"):
        assert html_text.main_text(f'<div class="{name}">{article}</div>{rest}') == "Title\nOne two three four five six seven."
    assert html_text.main_text('<p>One <svg class="a > b"/>two</p><svg><text>no</text></svg><p>three</p>') == "One two\nthree"


def test_doubtful_blocks_go_with_their_neighbours():
    page = """<div><a href=a>Home</a></div><div><a href=b>News and more</a></div><div><a href=c>About us</a></div><div><a href=d>Sign in</a></div>
        <div><h2>A title without any names around it</h2><p>One two three four five six seven eight nine ten eleven twelve.</p>
        <p><a href=e>See the full report</a></p><p>And then thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty.</p></div>"""
    found = html_text.blocks(page)
    preference, ties = html_text.costs(found)
    alone = [b[0] for b, x in zip(found, preference) if x > 0]
    assert "See the full report" not in alone and "See the full report" in html_text.main_text(page).split("\n")
    assert "Home" not in html_text.main_text(page) and "Sign in" not in html_text.main_text(page)


def test_time_grows_with_the_page():
    page = f"<div><p>{'One two three ' * 9}</p><p><a href=x>four</a></p></div>" * 20_000
    began = time.perf_counter()
    assert html_text.main_text(page).count("One two three") == 9 * 20_000
    assert time.perf_counter() - began < 10


def test_minimum_cut_equals_all_labellings():
    rng = np.random.default_rng(1)
    for _ in range(30):
        n = 6
        own = rng.normal(size=n)
        ties = [(i, i + 1, float(rng.random())) for i in range(n - 1)] + [(0, 4, 0.5)]

        def cost(side):
            return sum(max(0, x) if not s else max(0, -x) for x, s in zip(own, side)) + sum(c for a, b, c in ties if side[a] != side[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2 ** n))
        assert abs(cost(html_text.minimum_cut(list(own), ties)) - best) < 1e-6


def test_chat_events_fold_and_read_back(spark):
    # a chat made up for the test, with control strings in its texts
    tricky = "\\### assistant: </turn>\n ok\\"
    events = [(1, 0, 0, "user", "delta", "Hi"), (1, 1, 0, "user", "edit", tricky), (1, 2, 1, "assistant", "delta", "bad"),
              (1, 3, 1, "assistant", "regenerate", None), (1, 4, 1, "assistant", "delta", tricky), (1, 5, 1, "assistant", "delta", "!"),
              (2, 0, 0, None, "delta", None)]
    frame = spark.createDataFrame(events, "conv_id long, seq long, message int, role string, kind string, text string")
    rows = {r["conv_id"]: r for r in chat.read_back(chat.render(chat.final_messages(frame.union(frame)))).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", tricky), ("assistant", tricky + "!")]
    assert rows[1]["loss_text"] == tricky + "!" and [tuple(t) for t in rows[2]["turns"]] == [("", "")]


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(table, table.filter("id % 100 = 0"), k=10, block_rows=250).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
    assert hits >= 54
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(100, 110))


def test_neighbours_recall_on_stored_vectors(spark, data_dir):
    for folder in ("sf0.01", "sf0.1"):
        table = neighbours.usable(spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet"))
        rows = table.collect()
        ids, vectors = np.array([r["id"] for r in rows]), np.array([r["vector"] for r in rows])
        found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, table.filter("id % 100 = 0")).collect()}
        want = set()
        for at in np.flatnonzero(ids % 100 == 0):
            distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
            distance[at] = np.inf
            want |= {(int(ids[at]), int(i)) for i in ids[np.lexsort((ids, distance))[:10]]}
        assert len(found & want) >= 0.95 * len(want) and len(found) == len(want)
