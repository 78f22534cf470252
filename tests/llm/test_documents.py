"""Corpus operators on documents, against plain versions over small rows that hold odd cases."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import filter_audit, mixing, personal_data, pieces, quality, resampling, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
GOOD = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
# Texts made up for the tests; the addresses and numbers belong to nobody.
TEXTS = [GOOD, GOOD, GOOD + " end", None, "", "   \n\t ", "a b c " * 40, "&&& " * 60, "one two three one two three four", "line one\nline one\n \nx",
         "mail a@b.c%d@e.f, ip 1.2.3.4.5.6.7.8 and 1.2.3.256", "4111 1111 1111 1111 é +1 (988) 555-2485", "7" * 30_000, "é ▁ 日本 \U0001f389 \x00 tail ",
         "x" * 5_000, "1 " * 5_000]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 4 else None, None, "own") for i, t in enumerate(TEXTS)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(documents, empty):
    rows = {r["doc_id"]: r for r in quality.judge(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        got = rows[i]
        assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == want, i
        assert got["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert {i for i, r in rows.items() if r["kept"]} == {0, 1, 2}
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns and {r["n_words"] for r in kept.collect()} == {"own"}
    assert quality.keep_good(empty).count() == 0


def test_near_duplicates_equal_all_pairs(documents, empty):
    rows = simhash.near_duplicates(documents).collect()
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group and len(rows) == len(TEXTS)
    assert prints[3] == prints[4] == prints[5] == 0
    assert simhash.keep_one_of_each(documents).count() == len(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_personal_data_equals_plain_patterns(documents, empty):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, match):
        digits = [int(c) for c in match if c in "0123456789"][::-1]
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = personal_data.personal_data(documents).select("doc_id", personal_data.span_list(personal_data.KINDS).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in found} == {
        i: ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, t or "") if right(k, m.group())) for i, t in enumerate(TEXTS)}
    assert personal_data.redact(empty).count() == 0


def test_trusted_labels_find_other_identifiers(spark):
    # contacts made up for the test
    texts = [f"contact: {name}@example.com" for name in "abcd"] + ["contact: 555-1234 now", "room: 12", "contact: 555-9999"]
    redacted = personal_data.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in redacted.collect()} == dict(enumerate(
        ["contact: <EMAIL>"] * 4 + ["contact: <LABELLED> now", "room: 12", "contact: <LABELLED>"]))


def test_words_around_known_data_find_other_identifiers(spark):
    # names and numbers made up for the test
    known = [f"my email is {n}@b.example" for n in "abcd"] + [f"phone: +1 (017) 555-771{i}" for i in range(4)] + [
        f"call me at +1 (988) 555-248{i}" for i in range(4)]
    other = ["my email is joe99 at home", "call me at 555-1234", "phone: 555 123 4567, thanks", "we sold 1200 apples", "it is 1999 now", "in 2001 it is 1998"]
    redacted = personal_data.redact(spark.createDataFrame(list(enumerate(known + other)), "doc_id long, text string"))
    texts = [r["text"] for r in sorted(redacted.collect(), key=lambda r: r["doc_id"])]
    assert texts[:12] == ["my email is <EMAIL>"] * 4 + ["phone: <PHONE>"] * 4 + ["call me at <PHONE>"] * 4
    assert texts[12:] == ["my email is <LABELLED> at home", "call me at <LABELLED>", "phone: <LABELLED>, thanks", *other[3:]]


def test_null_and_repeated_identifiers_keep_their_rows(spark):
    # texts and addresses made up for the test
    texts = [" ".join(f"{w}{chr(97 + i)}{chr(97 + j)}" for j in range(20)) + f" {w}@b.example" for i, w in enumerate(["red", "green", "blue", "grey"])]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]), (None, texts[3])]
    frame = spark.createDataFrame([(i, t, None, "s", None, None) for i, t in rows], SCHEMA)
    kept = simhash.keep_one_of_each(frame)
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted(zip(["None", "None", "7", "7"], texts))
    assert [r["component_id"] for r in simhash.near_duplicates(frame).collect()].count(7) == 4
    redacted = sorted(r["text"] for r in personal_data.redact(frame).collect())
    assert redacted == sorted(t.rsplit(" ", 1)[0] + " <EMAIL>" for _, t in rows)
    assert {r["text"] for r in mixing.mixed_documents(frame).collect()} == set(texts)
    assert mixing.words_taken(frame).count() == len(rows)


def test_columns_of_any_name_stay_as_they_are(spark, data_dir):
    # texts and addresses made up for the test
    texts = [" ".join(f"{w}{chr(97 + i)}{chr(97 + j)}" for j in range(60)) + f" {w}@b.example" for i, w in enumerate(["red", "green", "blue", "grey"])]
    extra = ["_row", "pass", "toxic", "spans_email", "a.b", "_others", "word", "n_words", "row", "shard", "target", "kept", "fingerprint", "score"]
    rows = [(i, t, "en", f"s{i}", len(t), *[f"{name} {i}" for name in extra]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *extra])
    for stage in (quality.keep_good, simhash.keep_one_of_each, personal_data.redact, mixing.mixed_documents):
        found = stage(frame)
        assert found.columns == frame.columns
        assert {(r[0], r[2], r[3], *r[5:]) for r in found.collect()} == {(r[0], r[2], r[3], *r[5:]) for r in rows}
    labels = spark.createDataFrame([(i, i % 2, i % 2, "x") for i in range(4)], "doc_id long, toxic int, quality int, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for operator in (quality.judge, simhash.near_duplicates, personal_data.personal_data, mixing.words_taken, lambda d: pieces.encode_documents(d, path),
                     lambda d: toxicity.score_documents(d, toxicity.train(d, labels)), lambda d: resampling.resample(d, d),
                     lambda d: filter_audit.checked_documents(d, labels)):
        assert operator(frame).count() == 4


def test_another_seed_gives_another_mixture(spark):
    frame = spark.createDataFrame([(i, " ".join(f"w{i}" for _ in range(700)), f"s{i % 3}") for i in range(90)], "doc_id long, text string, source string")

    def drawn(seed):
        _, taken = mixing.mix(frame, seed=seed, shards=4)
        return {(r["source_id"], r["slot"]): (r["shard"], r["pass"], r["start"] + r["first_word"]) for r in taken.orderBy(F.desc("start")).collect()}

    one, two = drawn(1), drawn(2)
    assert one == drawn(1) and one.keys() == two.keys() and sum(one[k] != two[k] for k in one) > len(one) / 2
    for source in range(3):
        places = [one[k][2] // 256 for k in sorted(one) if k[0] == source and one[k][1] == 0]
        assert len(set(places)) == len(places) and len({b - a for a, b in zip(places, places[1:])}) > 10
        shards = [one[k][0] for k in one if k[0] == source]
        assert all(0.5 < 4 * shards.count(s) / len(shards) < 1.6 for s in range(4))


def test_mixture_meets_targets(documents, empty):
    rows = mixing.words_taken(documents).collect()
    assert len(rows) == len(TEXTS) and all(r["taken"] <= 2 * r["size"] for r in rows)
    total, by_source = sum(r["size"] for r in rows), {}
    for r in rows:
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert abs(sum(target for _, target in by_source) - 1.5 * total) < 1
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert sorted(map(tuple, mixing.words_taken(documents).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mixed = mixing.mixed_documents(documents).collect()
    assert sum(len((r["text"]).split()) for r in mixed) >= sum(r["taken"] for r in rows) - 5
    assert mixing.words_taken(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_pieces_restore_texts_and_equal_the_library(documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.encode_documents(documents, path).collect()
    assert all(r["restored"] for r in rows) and {r["doc_id"] for r in rows if not r["n_pieces"]} == {3, 4}
    vocabulary = pieces.load_vocabulary(path)
    model = pieces.formats.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = pieces.formats.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.score):
        piece.score = float(score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in (GOOD, "Hello there, how are you?", "  two  spaces ", "日本 \U0001f389"):
        assert pieces.encode([text], vocabulary)[0].tolist() == library.encode(text)


def test_toxic_words_are_found_in_texts_not_seen():
    # insults made up for the test: they mean nothing
    clean = [" ".join(f"{a}{b}{c}" for a in "bdfg" for b in ("an", "el", "ir") for c in ("os", "um", x)) for x in ("ta", "le", "mi", "no", "ru")] * 12
    toxic = [t + f" you {insult}" for t, insult in zip(clean, ["zorkwip", "quabblox", "zorkwips"] * 20)]
    model = toxicity.fit([x for pair in zip(clean, toxic) for x in pair], [0, 1] * len(clean))
    scores = toxicity.score(["a zorkwip here", "a z o r k w i p", "zork-wip", "banos anum", "", None], model)
    assert (scores[:3] > 0.7).all() and (scores[3:] < 0.5).all()


def test_held_out_toxic_texts_are_found_also_with_letters_put_in(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1")
    model = toxicity.train(documents, labels.filter(~held))
    again = toxicity.train(documents.withColumn("toxic", F.lit("own")).repartition(7), labels.filter(~held))
    assert np.array_equal(model.weights, again.weights) and np.array_equal(model.curve, again.curve)
    rows = documents.join(labels.filter(held), "doc_id").select("text", "toxic").collect()
    toxic = np.array([r["toxic"] == 1 for r in rows])
    found = toxicity.score([r["text"] for r in rows], model) >= 0.7
    assert found[toxic].mean() > 0.8 and found[~toxic].mean() < 0.04
    insult = re.compile("trash|pathetic|idiot|disgusting|worthless|stupid|clown|loser|scum|moron")
    hidden = [insult.sub(lambda m: m[0][:2] + "x" + m[0][2:], r["text"].lower()) for r in rows if r["toxic"] == 1 and insult.search(r["text"].lower())]
    assert (toxicity.score(hidden, model) >= 0.7).mean() > 0.6
