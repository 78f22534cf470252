"""Encode texts into subword pieces by their log scores, and decode them.

A text is cut into the pieces whose log scores have the largest sum (a unigram model).
Spaces belong to the pieces, so decoding gives back every text as it was; characters
that no piece covers are written as their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as formats

MARKER = "▁"
#: A run of spaces with the word behind it. No piece goes on after a word, so each can be cut alone.
UNITS = re.compile(" *[^ ]+| +")
BATCH_CHARS = 16_000_000
CELLS = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in a double-array trie.

    From state ``s``, the byte ``c`` leads to ``t = base[s] + c + 1`` if ``check[t] == s``.
    ``piece[t]`` is the number of the piece that ends there, or -1, and ``score`` its log
    score.  ``byte_ids`` are the pieces of the 256 bytes, ``written`` what each piece stands for.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    written: tuple[bytes, ...]


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``piece`` of a trie over ``keys``, which maps strings to piece numbers."""
    root: dict = {}
    for key, number in keys.items():
        node = root
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = number
    room = 600 + 2 * sum(map(len, keys))
    base, check, piece = [0] * room, [-1] * room, [-1] * room
    check[0], free, waiting, top = 0, 257, [(0, root)], 257
    for state, node in waiting:
        codes = sorted(c + 1 for c in node if c >= 0)
        piece[state] = node.get(-1, -1)
        if not codes:
            continue
        while check[free] >= 0:
            free += 1
        at = free
        while any(check[at - codes[0] + c] >= 0 for c in codes):
            at += 1
        base[state] = at - codes[0]
        for c in codes:
            check[base[state] + c] = state
            waiting.append((base[state] + c, node[c - 1]))
        top = max(top, base[state] + 257)
    return np.array(base[:top], np.int32), np.array(check[:top], np.int32), np.array(piece[:top], np.int32)


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte fallback.

    Unigram models bring log scores.  Models of merges bring ranks only; their pieces get
    the log probabilities of Zipf's law, by which a piece is as frequent as its rank is low.
    """
    model = formats.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    kinds = formats.ModelProto.SentencePiece
    score = np.array([p.score for p in model.pieces])
    if model.trainer_spec.model_type == formats.TrainerSpec.BPE:
        score = -np.log(2 - score) - np.log(np.log(len(score)) + 1)
    keys, written, byte_ids = {}, [], np.full(256, -1, np.int32)
    for i, p in enumerate(model.pieces):
        text = p.piece.replace(MARKER, " ").encode()
        if p.type == kinds.BYTE:
            text = bytes([int(p.piece[3:5], 16)])
            byte_ids[text[0]] = i
        elif p.type in (kinds.NORMAL, kinds.USER_DEFINED):
            if b" " in text.lstrip(b" "):
                raise ValueError(f"piece {i} runs over a space, which this encoder does not support")
            keys[text] = i
        else:
            text = b""
        written.append(text)
    if (byte_ids < 0).any():
        raise ValueError("the model has no pieces for single bytes")
    return Vocabulary(*double_array(keys), score, byte_ids, tuple(written))


def _cut(units: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over all ``units`` at once: their pieces in one array, and where each unit's start in it."""
    lengths = np.array([len(u) for u in units])
    n, width = len(units), int(lengths.max())
    padded = np.zeros((n, width + 1), np.int32)
    padded[np.arange(width + 1) < lengths[:, None]] = np.frombuffer(b"".join(units), np.uint8).astype(np.int32) + 1
    text = np.ascontiguousarray(padded.T)  # a row for each position, so that a step reads one row
    best = np.full((width + 1, n), -np.inf)
    best[0] = 0
    came, by = np.zeros((width + 1, n), np.int32), np.full((width + 1, n), -1, np.int32)
    fallback = v.score.min() - 10

    for i in range(width):
        begun = np.flatnonzero((best[i] > -np.inf) & (lengths > i)).astype(np.int32)
        lead = text[i][begun] - 1
        size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        single = np.zeros(len(begun), bool)
        so_far, local = best[i][begun], np.arange(len(begun), dtype=np.int32)
        rows, state = begun, np.zeros(len(begun), np.int32)
        for j in range(i, width):
            code = text[j][rows]
            to = v.base[state] + code
            alive = np.flatnonzero((v.check[to] == state) & (code > 0))
            if not len(alive):
                break
            rows, local, state = rows[alive], local[alive], to[alive]
            piece = v.piece[state]
            ends = np.flatnonzero(piece >= 0)
            piece, at, source = piece[ends], rows[ends], local[ends]
            if j - i < 4:
                single[source] |= size[source] == j + 1 - i
            value = so_far[source] + v.score[piece]
            better = np.flatnonzero(value > best[j + 1][at])
            at = at[better]
            best[j + 1][at], came[j + 1][at], by[j + 1][at] = value[better], i, piece[better]
        for k in range(1, 5):  # characters without a piece
            bare = np.flatnonzero(~single & (size == k))
            at, value = begun[bare], so_far[bare] + fallback
            better = value > best[min(i + k, width)][at]
            best[min(i + k, width)][at[better]], came[min(i + k, width)][at[better]], by[min(i + k, width)][at[better]] = value[better], i, -1

    found, at, rows = [], lengths.copy(), np.arange(n)
    while len(rows):
        here = at[rows]
        start, piece = came[here, rows], by[here, rows]
        for back in range(1, 5):  # the bytes of a character without a piece, last first
            raw = (piece < 0) & (here - back >= start)
            if raw.any():
                found.append((rows[raw], here[raw] - back, v.byte_ids[text[here[raw] - back, rows[raw]] - 1]))
        found.append((rows[piece >= 0], start[piece >= 0], piece[piece >= 0]))
        at[rows] = start
        rows = rows[start > 0]
    unit, place, ids = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((place, unit))
    return ids[order].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(unit, minlength=n))))


def encode(texts: list[str | None], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all ``texts`` in one array, and the limits of each text in it. Empty and null texts have none."""
    known: dict[str, int] = {}
    words = [[known.setdefault(u, len(known)) for u in UNITS.findall(" " + t)] if t else [] for t in texts]
    if not known:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    units = [u.encode() for u in known]
    order = sorted(range(len(units)), key=lambda i: len(units[i]))
    ids, starts, counts, done, base = [], np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), 0, 0
    while done < len(order):  # units of like length together, as many as memory allows
        upto = min(len(order), done + max(1, CELLS // (len(units[order[done]]) + 8)))
        while upto > done + 1 and (upto - done) * len(units[order[upto - 1]]) > CELLS:
            upto = done + (upto - done) // 2
        found, limits = _cut([units[i] for i in order[done:upto]], v)
        starts[order[done:upto]], counts[order[done:upto]] = base + limits[:-1], np.diff(limits)
        ids.append(found)
        done, base = upto, base + len(found)
    flat = np.fromiter((u for w in words for u in w), np.int64, sum(map(len, words)))
    sizes = counts[flat]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    taken = np.concatenate(ids)[np.repeat(starts[flat] - ends[:-1], sizes) + np.arange(ends[-1])]
    return taken, ends[np.concatenate(([0], np.cumsum([len(w) for w in words])))]


def decode(ids: list[int], v: Vocabulary) -> str:
    """The text that ``ids`` stand for, without the space that encoding puts first."""
    return b"".join(map(v.written.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _slices(batch: pa.RecordBatch, column: pa.Array) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have at most ``BATCH_CHARS`` bytes together, or one row."""
    sizes = np.cumsum(np.nan_to_num(np.array(pa.compute.binary_length(column).to_numpy(zero_copy_only=False), float)))
    start = 0
    while start < len(batch):
        limit = (sizes[start - 1] if start else 0) + BATCH_CHARS
        end = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(documents: DataFrame, model_file: str, check: bool = True) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``n_pieces`` of every document, and ``restored``.

    ``restored`` tells whether decoding the pieces gave back the text; it is null if not
    ``check``.  A null or empty text has no pieces.  The trie goes to the executors once;
    its size is that of the vocabulary.
    """
    v = load_vocabulary(model_file)

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole, whole["text"]):
                texts = batch["text"].to_pylist()
                ids, limits = encode(texts, v)
                same = [decode(ids[a:b].tolist(), v) == (t or "") for t, a, b in zip(texts, limits, limits[1:])] if check else [None] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(limits)), pa.array(same, pa.bool_())], ["doc_id", "piece_ids", "n_pieces", "restored"])

    return documents.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(
        of_batch, "doc_id long, piece_ids array<int>, n_pieces long, restored boolean")
