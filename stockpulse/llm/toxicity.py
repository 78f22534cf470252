"""Toxic texts by a subsequence string kernel, Nyström landmarks and a support vector machine.

The kernel compares two words by the three-letter subsequences that they share, the ends of
a word counting as letters.  The letters need not be neighbours: each step away costs a factor
``DECAY``, and a subsequence may spread over ``SPREAD`` letters.  So an insult is still near to
itself with letters left out or put in, which the machine also sees in training, and near to its
inflections.  Words are compared after spaced letters (``i d i o t``), signs inside a word and
digits that stand for letters are undone.

Labels are known for documents only.  The machine learns the words that only toxic texts have, too
often for chance, against all words of the clean texts.  A document's score comes from its most toxic
word and from how many of its words are clearly toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = 64
DECAY = 0.8
SPREAD = 6
PIECE = 24
#: Marks for the ends of a word, so that ``closer`` differs from ``loser`` by more than a letter put in.
FIRST, LAST = "\x01", "\x02"
RIDGE = 0.1
#: Variants of each insult that training makes, and what it costs to miss all with a letter inside; all insults as written cost 2000.
VARIANTS = 10
INSIDE = 3000
#: The margin from which a word counts as clearly toxic; the machine puts insults at 1.
CLEAR = 0.4
SPACED = re.compile(r"(?<!\w)(?:[^\W_][\W_]{1,2}){3,}[^\W_](?!\w)")
SIGNS = re.compile(r"[\W\d_]+")
#: Signs and digits that stand for letters.
STAND_INS = str.maketrans("01345789@$", "oieastbgas")
#: Steps from a subsequence's first letter to the second and third, with the weight of the whole.
SHAPES = [(i, j, DECAY ** (j + 1)) for i in range(1, SPREAD - 1) for j in range(i + 1, SPREAD)]


@dataclass(frozen=True)
class Model:
    """The weight of each three-letter subsequence, what a margin adds to, and the logistic curve from a text's ``evidence`` to its score."""

    weights: np.ndarray
    offset: float
    curve: np.ndarray


def evidence(margins: np.ndarray) -> tuple[float, float, float]:
    """Of the margins of a text's different words: the largest, within -1 and 1, how many are clearly toxic, as a logarithm, and 1."""
    return min(1.0, float(margins.max(initial=-1))), float(np.log1p((margins > CLEAR).sum())), 1.0


def units(text: str | None) -> list[str]:
    """The words of a text in lower case, each run of spaced single letters as one word."""
    return SPACED.sub(lambda m: SIGNS.sub("", m[0].translate(STAND_INS)), (text or "").lower()).split()


def _pieces(word: str) -> list[str]:
    """The word's letters between marks for its ends, in overlapping pieces if it is long."""
    bare = FIRST + SIGNS.sub("", word.strip("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~").translate(STAND_INS)) + LAST
    return [bare] if len(bare) <= PIECE else [bare[i:i + PIECE] for i in range(0, len(bare) - PIECE // 2, PIECE // 2)]


def _subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``words``, their subsequences' numbers, and normalised weights, one shape and place at a time."""
    lengths = np.array([len(w) for w in words], np.int64)
    text = np.zeros((max(PIECE, SPREAD) + SPREAD, len(words)), np.int32)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % (LETTERS - 1) + 1
    text[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(np.arange(len(words)), lengths)] = letters
    norm = np.sqrt(sum(w * w * np.maximum(lengths - j, 0) for _, j, w in SHAPES))
    for at in range(int(lengths.max(initial=0)) - 2):
        for i, j, weight in SHAPES:
            rows = np.flatnonzero(lengths > at + j)
            if len(rows):
                yield rows, (text[at][rows] * LETTERS + text[at + i][rows]) * LETTERS + text[at + j][rows], weight / norm[rows]


def margins(words: list[str], weights: np.ndarray) -> np.ndarray:
    """How far on the toxic side each word lies; a word of several pieces as its worst piece."""
    cut = [_pieces(w) for w in words]
    flat = [p for pieces in cut for p in pieces]
    total = np.zeros(len(flat))
    for some in np.array_split(np.argsort([len(p) for p in flat], kind="stable"), 1 + len(flat) // 50_000):
        part = np.zeros(len(some))
        for rows, numbers, weight in _subsequences([flat[i] for i in some]):
            part[rows] += weights[numbers] * weight
        total[some] = part
    return np.maximum.reduceat(total, np.cumsum([0] + [len(p) for p in cut[:-1]])) if words else total


def _disguised(words: list[str], rng: np.random.Generator) -> tuple[list[str], list[str]]:
    """``VARIANTS`` of each word with a letter put inside, which hides it, and as many with one put before, which makes another word."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    inside, before = [], []
    for word in words:
        for letter, place in zip(rng.integers(0, 26, 2 * VARIANTS).reshape(-1, 2), rng.random(VARIANTS)):
            at = 2 + int(place * max(1, len(word) - 3))
            inside.append(word[:at] + letters[letter[0]] + word[at:])
            before.append(word[:1] + letters[letter[1]] + word[1:])
    return inside, before


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method; the last column of ``x`` is 1."""
    def loss(w: np.ndarray) -> float:
        return float(RIDGE * w @ w + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa, ca = x[active], cost[active]
        move = np.linalg.solve(xa.T @ (xa * ca[:, None]) + np.eye(len(w)) * RIDGE, xa.T @ (ca * y[active])) - w
        length, now = 1.0, loss(w)
        while length > 1e-3 and loss(w + length * move) > now:
            length /= 2
        w = w + length * move
        if np.abs(length * move).max() < 1e-5:
            break
    return w


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 320, rounds: int = 3, seed: int = 3) -> Model:
    """A model from labelled texts; with texts of one class only, every score is that class's share.

    A third of the texts is kept back to fit the curve from margins to scores.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return Model(np.zeros(LETTERS ** 3), 0.0, np.array([0.0, 0.0, 4.0 if len(toxic) and toxic.all() else -4.0]))
    numbers: dict[str, int] = {}
    bags = [np.unique([numbers.setdefault(p, len(numbers)) for u in units(t) or [""] for p in _pieces(u)]) for t in texts]
    words = list(numbers)
    kept = np.arange(len(bags)) % 3 == 2
    learn = [b for b, k in zip(bags, kept) if not k]
    label = toxic[~kept]
    count = [np.bincount(np.concatenate([b for b, t in zip(learn, label) if t == side] or [np.zeros(0, int)]), minlength=len(words)) for side in (False, True)]
    share = max(1, label.sum()) / len(label)
    odds = np.log((count[1] + 0.1) / share / ((count[0] + 0.1) / (1 - share + 1e-9))) * np.sqrt(count[1])
    # Words that only toxic texts have, too often for chance.
    telling = np.flatnonzero((count[0] == 0) & (count[1] * -np.log(share) > 6.5))

    # Landmarks: the words that speak most for toxic texts, and half as many of the others.
    chosen = np.argsort(-odds)[:2 * landmarks // 3]
    others = np.setdiff1d(np.flatnonzero(count[0]), chosen)
    chosen = np.concatenate([chosen, rng.choice(others, min(len(others), landmarks - len(chosen)), replace=False)])
    spelled = list(_subsequences([words[i] for i in chosen]))
    # The table has a row for each subsequence of a landmark; row 0 stands for all others.
    shared = np.unique(np.concatenate([found for _, found, _ in spelled] or [np.zeros(1, int)]))
    line = np.zeros(LETTERS ** 3, np.int32)
    line[shared] = np.arange(1, len(shared) + 1)
    table = np.zeros((len(shared) + 1, len(chosen)), np.float32)
    for rows, found, weight in spelled:
        np.add.at(table, (line[found], rows), weight)

    def kernel(some: list[str]) -> np.ndarray:
        out = np.zeros((len(some), len(chosen)), np.float32)
        for rows, found, weight in _subsequences(some):
            out[rows] += table[line[found]] * weight[:, None].astype(np.float32)
        return out

    def spread(w: np.ndarray) -> np.ndarray:
        """The machine's weights on landmarks as weights on subsequences."""
        out = np.zeros(LETTERS ** 3)
        out[shared] = table[1:] @ (root @ w[:-1])
        return out

    def named(some: np.ndarray) -> list[str]:
        return [words[i] for i in some]

    value, vector = np.linalg.eigh(kernel(named(chosen)).astype(float))
    root = vector / np.sqrt(np.maximum(value, 1e-3))
    clean, worth = np.flatnonzero(count[0]), odds
    against = rng.choice(clean, min(len(clean), 15_000), replace=False)
    for _ in range(rounds):
        found = telling if len(telling) else np.unique([b[np.argmax(worth[b])] for b, t in zip(learn, label) if t])
        against = np.setdiff1d(against, found)
        inside, before = _disguised(named(found), rng)
        x = kernel(named(found) + inside + named(against) + before) @ root
        x = np.column_stack([x, np.ones(len(x))])
        y = np.repeat([1.0, -1.0], [len(found) + len(inside), len(against) + len(before)])
        heard = (count[1][found] + 1) / (count[1][found] + 1).sum()
        cost = np.concatenate([2000 * heard, np.repeat(INSIDE * heard / VARIANTS, VARIANTS), 4000 * (calm := 1.0 + count[0][against]) / max(1.0, calm.sum()),
                               np.repeat(300 * heard / VARIANTS, VARIANTS)])
        w = _support_vectors(x, y, cost)
        worth = margins(words, spread(w)) + w[-1]
        # The clean words nearest to the toxic side join the next round.
        against = np.union1d(against, clean[np.argsort(-worth[clean])[:5_000]])
    weights = spread(w)

    held = [i for i in np.flatnonzero(kept)] or list(range(len(bags)))
    scored = margins(words, weights) + w[-1]
    x, truth = np.array([evidence(scored[bags[i]]) for i in held]), toxic[held].astype(float)
    even = np.where(truth == 1, np.sqrt(max(1, (truth == 0).sum()) / max(1, truth.sum())), 1.0)  # toxic texts are few
    start = np.array([3.0, 1.0, -1.0])
    curve = start
    for _ in range(50):  # logistic regression with a weak pull to the first curve
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (even * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (even * (truth - p)) - 0.1 * (curve - start))
        curve = curve + np.clip(step, -2, 2)
    return Model(weights, float(w[-1]), curve)


def score(texts: list[str | None], model: Model) -> np.ndarray:
    """From 0 to 1, how likely each text is toxic; a text without words scores as its lack of margins says."""
    known: dict[str, int] = {}
    bags = [[known.setdefault(u, len(known)) for u in dict.fromkeys(units(t))] for t in texts]
    found = margins(list(known), model.weights) + model.offset
    return 1 / (1 + np.exp(-np.clip(np.array([evidence(found[b]) for b in bags]).reshape(-1, 3) @ model.curve, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000, longest: int = 50_000) -> Model:
    """``fit`` on about ``sample_rows`` toxic and as many clean documents; with fewer, on all.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; other labels than 0 and 1 are left out.
    A hash of ``doc_id`` draws the documents from the labels alone, so only texts that are drawn leave their task.  Texts over
    ``longest`` characters take no part in training.
    """
    marks = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic_label"))
    rows = dict(marks.groupBy("toxic_label").count().collect())
    wanted = " or ".join(f"toxic_label = {side} and pmod(xxhash64(doc_id), 1000000) < {1_000_000 * sample_rows / n}" for side, n in rows.items())
    drawn = documents.select("doc_id", "text").join(F.broadcast(marks.filter(wanted or "false")), "doc_id")
    found = drawn.filter(F.char_length("text") <= longest).select("text", "toxic_label").collect()
    found.sort(key=lambda r: (blake2b(r[0].encode("utf-8", "surrogatepass")).digest(), r[1]))
    return fit([r[0] for r in found], np.array([r[1] == 1 for r in found]))


def score_documents(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every whole text; null texts count as empty."""
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(batch["text"].to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return documents.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(of_batch, "doc_id long, score double, predicted int")
