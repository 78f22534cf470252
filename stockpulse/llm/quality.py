"""Quality rules for documents, run as a short-circuit cascade.

A rule is a Boolean SQL expression that is true for a bad document.  Before the
rules run over a table, each is timed on a bounded sample, where the share of
rows it rejects is counted too.  The cascade then asks the rules in the order of
rejections per second: cheap rules that reject much come first, and a document
that one rule has rejected costs nothing in the later ones.  The order changes
only the speed: a document is kept if and only if no rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\\x20\\x09-\\x0D"
UPPER_RUNS = r"regexp_count(text, '\\p{Lu}{3,}')"


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is SQL over ``text`` and the columns of ``measures``."""

    name: str
    rejects: str


#: Too short to teach anything, or mostly phrases that the text repeats.
BASE_RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
)
#: Symbol noise and tables, capitals throughout, copied lines, and words of no natural length.
FURTHER_RULES = (
    Rule("symbols", "4 * n_symbols > n_words"),
    Rule("capitals", f"2 * {UPPER_RUNS} > n_words"),
    Rule("copied_lines", r"2 * n_dup_lines > size(split(text, '\n'))"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


def measures(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules read, over each whole text.

    ``n_words`` words between white space, ``word_chars`` their code points,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines holding a word
    that equal an earlier line, and ``n_repeat_words`` words inside a window of
    three words that occurs at least twice in the text.  A null text counts as
    empty.  Columns of these names in the input are replaced.

    A window is one number, its hash above its position, and the numbers are sorted
    within the row: equal windows become neighbours, a long text costs n log n, and no
    row leaves its task.  The hash has 64 bits less those that the position needs.
    """
    text = documents.withColumn("text", F.expr("coalesce(text, '')"))
    words = text.withColumn("_words", F.expr(rf"""
        filter(split(text, '[{SPACE}]+'), w -> w != '')"""))
    counted = words.withColumns({
        "n_words": F.expr("cast(size(_words) as bigint)"),
        "word_chars": F.expr("cast(char_length(array_join(_words, '')) as bigint)"),
        "n_symbols": F.expr("cast(regexp_count(text, '[#*$%&|<>]') as bigint)"),
        "_lines": F.expr(rf"filter(split(text, '\n'), x -> x rlike '[^{SPACE}]')"),
        "_bits": F.expr("length(bin(size(_words)))"),
    }).withColumn("_windows", F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->
            shiftleft(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), _bits) | i))"""))
    found = counted.withColumns({
        "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"),
        "_repeated": F.expr("""
            sort_array(transform(filter(_windows, (x, i) ->
                shiftright(x, _bits) <=> shiftright(get(_windows, i + 1), _bits)
                or shiftright(x, _bits) <=> shiftright(get(_windows, i - 1), _bits)),
                x -> cast(x & (shiftleft(1L, _bits) - 1) as int)))"""),
    })
    return found.withColumn("n_repeat_words", F.expr("""
        aggregate(_repeated, named_struct('words', 0L, 'last', -3),
                  (a, at) -> named_struct('words', a.words + least(3, at - a.last), 'last', at), a -> a.words)"""
    )).drop("_words", "_lines", "_bits", "_windows", "_repeated")


def plan_cascade(documents: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """``rules`` in the order of rejections per second on a sample of about ``sample_rows`` documents.

    Equal rates, as on an empty table, keep the given order.
    """
    share = min(1.0, 1.2 * sample_rows / max(1, documents.count()))
    sample = measures(documents.select("text").sample(fraction=share, seed=seed).limit(sample_rows)).cache()
    try:
        size = max(1, sample.count())
        rate = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.filter(F.expr(rule.rejects)).count()
            rate[rule.name] = rejected / size / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -rate[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule of the cascade that rejects the row, else null; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, rules: tuple[Rule, ...] = FURTHER_RULES) -> DataFrame:
    """``documents`` with ``measures``, ``base_failed``, ``rejected_by`` and ``kept``.

    A document that fails ``BASE_RULES`` is never kept and skips the cascade.
    Null and empty texts have no words, so they fail.
    """
    order = plan_cascade(documents, rules)
    base = first_rejection(list(BASE_RULES))
    return measures(documents).withColumn("_base", base).withColumns({
        "base_failed": F.expr("_base is not null"),
        "rejected_by": F.coalesce("_base", F.when(F.expr("_base is null"), first_rejection(order))),
    }).withColumn("kept", F.expr("rejected_by is null")).drop("_base")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that every rule lets pass, with their own columns and texts."""
    names = [f"`{c}`" for c in documents.columns]
    original = documents.withColumn("_row", F.struct(*names))
    # A plain filter would make Spark copy the expressions of all counts into its condition, many times over.
    kept = judge(original).select(F.explode_outer(F.expr("if(kept, array(_row), null)")).alias("_row"))
    return kept.filter("_row is not null").select("_row.*")
