"""Chat logs as events: rebuild the final messages, render conversations, and read them back.

An event belongs to a message and has a place in the sequence of its conversation:
``delta`` adds text, ``edit`` replaces the message by its text, ``regenerate`` starts it anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
#: Characters of the template's control strings, and what stands for them within roles and texts.
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}


def escape(text: str) -> str:
    """``text`` without any character of a control string; ``unescape`` gives it back."""
    for sign, code in ESCAPES.items():
        text = text.replace(sign, code)
    return text


def unescape(text: str) -> str:
    for sign, code in reversed(ESCAPES.items()):
        text = text.replace(code, sign)
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and ``text`` after all events (``conv_id``, ``seq``, ``message``, ``role``, ``kind``, ``text``).

    Events are folded by message, so one very long conversation is spread over many tasks.
    Null texts count as empty; repeated events of one ``seq`` count once.
    """
    event = F.struct("seq", F.expr("kind <> 'delta'").alias("anew"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    return events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("e")).withColumn(
        "since", F.expr("coalesce(array_max(transform(filter(e, x -> x.anew), x -> x.seq)), e[0].seq)")).select(
        "conv_id", "message", F.expr("element_at(e, -1).role").alias("role"),
        F.expr("array_join(transform(filter(e, x -> x.seq >= since), x -> x.text), '')").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of each conversation.

    The spans are (start, end) in code points around each text of an assistant, which a model learns.
    """
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch["turns"]:
                parts, at, mask = [], 0, []
                for turn in turns.as_py():
                    head, body = f"### {escape(turn['role'])}: ", escape(turn["text"])
                    if turn["role"] == "assistant":
                        mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
                    parts += head, body, END
                    at += len(head) + len(body) + len(END)
                texts.append("".join(parts))
                spans.append(mask)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(texts, pa.string()), pa.array(
                spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["conv_id", "formatted", "loss_spans"])

    gathered = messages.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))
    return gathered.toDF("conv_id", "turns").mapInArrow(of_batch, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def read_back(rendered: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text), ``loss_text`` and ``formatted_chars`` from what ``render`` returns."""
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, learnt, sizes = [], [], []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                parts = [p.removeprefix("### ").partition(": ") for p in text.split(END)[:-1]]
                turns.append([{"role": unescape(role), "text": unescape(body)} for role, _, body in parts])
                learnt.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(turns, turn), pa.array(learnt, pa.string()), pa.array(sizes, pa.int64())],
                                             ["conv_id", "turns", "loss_text", "formatted_chars"])

    return rendered.mapInArrow(of_batch, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")


def digests(events: DataFrame) -> DataFrame:
    """Per conversation of an event log: number and digest of the turns, and of the text to learn, read back from the rendering."""
    return read_back(render(final_messages(events))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.expr(r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)").alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
