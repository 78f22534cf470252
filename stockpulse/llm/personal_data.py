"""Personal data in texts: fixed recognisers, and identifiers found by the words around them.

The recognisers find e-mail and IP addresses, card and telephone numbers.  They are the
seeds of a bootstrap: words such as ``contact:`` or ``call me at`` that mostly stand next
to known personal data are trusted, and trusted words mark further values as personal,
whatever their form.  These values in turn vouch for other words around them.

All patterns match without nested repetition, so that long runs of digits, dots or
letters take linear time and no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.rows import OTHERS, packed, restored
from stockpulse.session import written

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like.
PATTERNS = {
    "email": r"(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\\.[A-Za-z0-9-]"
             r"(?:[A-Za-z0-9.-](?<!\\.(?![A-Za-z0-9-])))*+",
    "ip": r"(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": r"(?:[0-9\\x20-](?<=[0-9]|[0-9][\\x20-](?=[0-9]))){13,}+",
    "phone": r"\\+[0-9][\\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind has, to pass over other texts quickly.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
DIGITS = "regexp_replace(m, '[^0-9]', '')"
#: Whether a match ``m`` is of its kind.
CHECKS = {
    "email": "true",
    "ip": "forall(split(m, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', right(ltrim('0', p), 3))) <= 255)",
    "card": f"""length({DIGITS}) between 13 and 19 and aggregate(
        transform(split(reverse({DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(d >= '5', 9, 0))),
        0, (a, d) -> a + d) % 10 = 0""",
    "phone": f"length({DIGITS}) between 9 and 15",
}
#: What may be an identifier: a token with a digit or an ``@``, and the groups of digits that follow it after a space each.
VALUE = (r"(?<![^\\s\"\'<>,;:=#(\\[])[^0-9@\\s\"\'<>,;:=#(\\[]*+[0-9@][^\\s\"\'<>,;]*+"
         r"(?:(?<=[0-9)])\\x20[(]?[0-9][0-9().-]*+(?![\\p{L}@_]))*+")
#: A word beside a value, with the sign that makes it a label.
WORD = r"[\\p{L}\\p{M}\\p{N}_-]++[:=#]?+"
SPAN = "array<struct<start:int,end:int>>"


def _matches(kind: str) -> Column:
    pattern = PATTERNS[kind]
    return F.expr(f"if(contains(text, '{NEEDS[kind]}'), regexp_extract_all(text, '{pattern}', 0), array())")


def _spans(kind: str) -> Column:
    """Start and end, in code points, of the matches in ``_<kind>`` that pass the check of their kind."""
    return F.expr(f"""
        if(size(_{kind}) = 0, cast(array() as {SPAN}), aggregate(
            zip_with(_{kind}, split(text, '{PATTERNS[kind]}', -1), (m, gap) -> named_struct('m', m, 'gap', char_length(gap))),
            named_struct('at', 0, 'out', cast(array() as {SPAN})),
            (a, x) -> if(x.m is null, a, named_struct(
                'at', a.at + x.gap + char_length(x.m),
                'out', if(exists(array(x.m), m -> {CHECKS[kind]}),
                          concat(a.out, array(named_struct('start', a.at + x.gap, 'end', a.at + x.gap + char_length(x.m)))), a.out))),
            a -> a.out))""")


def known_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with an array column ``spans_<kind>`` of (start, end) for each kind; null texts have none."""
    matched = documents.withColumns({f"_{k}": _matches(k) for k in KINDS})
    return matched.withColumns({f"spans_{k}": _spans(k) for k in KINDS}).drop(*[f"_{k}" for k in KINDS])


def possible_values(documents: DataFrame) -> DataFrame:
    """``documents`` with an array column ``_values``: each ``value`` that may be an identifier, its ``start`` and ``patterns``.

    A pattern is the one, two or three words before the value, or after it, up to the next value and within 100 characters.
    """
    def beside(text: str, side: str, part: str) -> str:
        words = f"regexp_extract_all(regexp_replace(lower({text}), '\\x20([:=#])', '$1'), '{WORD}', 0)"
        return (f"flatten(transform(array({words}), w -> transform(filter(array(1, 2, 3), k -> k <= size(w)), "
                f"k -> concat('{side} ', array_join({part}, ' ')))))")

    cut = documents.withColumns({"_m": F.expr(f"regexp_extract_all(text, '{VALUE}', 0)"), "_gaps": F.expr(f"split(text, '{VALUE}', -1)")})
    return cut.withColumn("_values", F.expr(f"""
        aggregate(zip_with(zip_with(_m, _gaps, (m, gap) -> named_struct('m', m, 'gap', gap)), slice(_gaps, 2, size(_gaps)),
                           (x, next) -> named_struct('m', x.m, 'gap', x.gap, 'next', next)),
            named_struct('at', 0, 'out', cast(array() as array<struct<value:string,start:int,patterns:array<string>>>)),
            (a, x) -> if(x.m is null, a, named_struct('at', a.at + char_length(x.gap) + char_length(x.m), 'out', concat(a.out, array(named_struct(
                'value', regexp_replace(x.m, '[.)!?:]+$', ''), 'start', a.at + char_length(x.gap), 'patterns', concat(
                    {beside("right(x.gap, 100)", "before", "slice(w, -k, k)")}, {beside("left(x.next, 100)", "after", "slice(w, 1, k)")})))))),
            a -> a.out)""")).drop("_m", "_gaps")


def trusted_patterns(values: DataFrame, rounds: int = 3, least_share: float = 0.6, least_values: int = 3,
                     least_share_of_word: float = 0.9) -> DataFrame:
    """``pattern`` and ``trust`` of the patterns that mostly stand next to personal data.

    ``values`` has ``value``, its ``patterns``, and whether it is ``known`` personal data.
    In each round a pattern's trust is the mean score of all values it stands next to,
    repeats included; it counts from ``least_share`` and ``least_values`` different scored
    values on.  A single word that is no label, such as ``is``, stands next to much else and
    needs ``least_share_of_word``.  A value scores 1 if it is known, else as its most trusted pattern does.
    """
    graph = written(values.select("value", "known", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(
        F.count("*").alias("n"), F.max(F.col("known").cast("double")).alias("seed")), "patterns")
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = written(scored.groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("trust"), F.expr("count_if(score > 0)").alias("vouchers"))
            .filter((F.col("trust") >= F.when(F.col("pattern").rlike(" .* |[:=#]$"), least_share).otherwise(least_share_of_word)) & (F.col("vouchers") >= least_values)).select("pattern", "trust"), "patterns")
        reached = graph.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("reached"))
        scored = graph.join(reached, "value", "left").withColumn("score", F.expr("greatest(seed, coalesce(reached, 0))"))
    return patterns


def _all_spans(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row of ``documents``, and its spans; rows are told apart by a number stored with them."""
    spans = [f"spans_{k}" for k in KINDS]
    stored = written(possible_values(known_spans(documents)).select(
        *columns, *spans, "_values", F.monotonically_increasing_id().alias("_row")), "personal")
    values = stored.select("_row", F.concat(*spans).alias("_known"), F.explode("_values").alias("v")).select(
        "_row", "v.*", F.expr("v.start + char_length(v.value)").alias("end"), "_known").withColumn(
        "known", F.expr("exists(_known, s -> s.start < end and start < s.end)")).drop("_known").filter("char_length(value) >= 3")
    further = values.filter("not known").select("_row", "start", "end", F.explode("patterns").alias("pattern")).join(
        trusted_patterns(values), "pattern", "left_semi")
    found = further.groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans_labelled"))
    return stored.join(found, "_row", "left").withColumn(
        "spans_labelled", F.expr(f"coalesce(spans_labelled, cast(array() as {SPAN}))")).drop("_row", "_values")


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``spans_<kind>`` for each of ``KINDS``, and ``spans_labelled``, found by trusted patterns.

    Each row of ``documents`` gives one row, also if its ``doc_id`` is null or repeated.
    Labelled values hold a digit or an ``@`` and overlap no known span.  A null text counts as empty.
    """
    return _all_spans(documents.select("doc_id", "text"), ["doc_id"])


def span_list(kinds: tuple[str, ...]) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, by kind and start, comma-joined."""
    return F.expr("array_join(concat(" + ", ".join(
        f"transform(spans_{k}, s -> concat('{k}:', s.start, ':', s.end))" for k in kinds) + "), ',')")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each piece of personal data replaced by its kind in angle brackets.

    Overlapping spans become one mark, that of the first.  ``n_chars``, if there is one, is
    counted anew; null texts stay null.
    """
    kinds = (*KINDS, "labelled")
    marked = F.expr("array_sort(concat(" + ", ".join(
        f"transform(spans_{k}, s -> named_struct('start', s.start, 'end', s.end, 'mark', '<{k.upper()}>'))" for k in kinds) + "))")
    found = _all_spans(packed(documents), ["text", OTHERS]).withColumn("_spans", marked)
    text = F.expr("""
        if(size(_spans) = 0, text, aggregate(_spans, named_struct('at', 0, 'out', cast(array() as array<string>)),
            (a, s) -> if(s.end <= a.at, a, named_struct('at', s.end, 'out',
                if(s.start < a.at, a.out, concat(a.out, array(substring(text, a.at + 1, s.start - a.at), s.mark))))),
            a -> concat(array_join(a.out, ''), substring(text, a.at + 1))))""")
    return restored(found.withColumn("text", text), documents.columns, recount=True)
