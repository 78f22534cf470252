"""Shopper question log: intent tags, mentioned price change, linked product.

Intent detection is an ordered chain of regular-expression tests on the
lower-cased text.  Product linking finds catalog names (tier 1) or name words
(tier 2) occurring anywhere in the text.  Instead of testing every text
against every name, each name is indexed by its rarest 4-character gram: a
text can only contain the name if it contains that gram, so texts and names
meet through an equi-join on grams and each candidate is then verified with
one substring comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4

# Intents in priority order, each with its trigger phrases (regular
# expressions; '.*' stays within one line).
INTENTS = [
    ("forecast", ["forecast", "predict", "demand", "how many", "sales next", "will.*sell", "expected sales"]),
    ("pricing", ["price", "pricing", "cost", "how much should"]),
    ("inventory", ["stock", "inventory", "running out"]),
    ("simulation", ["what if", "simulate", "scenario", "if i", "happens if", "reduce.*by", "increase.*by"]),
    ("comparison", ["compare", "vs", "versus", "better", "worse", "which product", "best", "worst"]),
    ("risk", ["risk", "opportunity", "danger", "problem", "expiring", "expire", "clearance"]),
]


def unique_questions(questions: DataFrame) -> DataFrame:
    """One row per question id (a question logged twice is a copy)."""
    return questions.dropDuplicates(["question_id"])


def mentions(t: Column, name: str) -> Column:
    """Whether a lower-cased text holds a phrase of the intent ``name``."""
    return t.rlike("|".join(dict(INTENTS)[name]))


def intent(t: Column) -> Column:
    expr = None
    for name, _ in INTENTS:
        cond = mentions(t, name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("general"))


def price_change(t: Column) -> Column:
    """First number of a text that mentions 'price', negative for a cut."""
    num = F.regexp_extract(t, r"([0-9]+(\.[0-9]+)?)", 1)
    value = F.when(num != "", num.cast("double"))
    cut = t.contains("reduce") | t.contains("decrease")
    return F.when(t.contains("price"), F.when(cut, -value).otherwise(value) + F.lit(0.0))


def tag_questions(questions: DataFrame) -> DataFrame:
    t = F.lower(F.col("text"))
    return unique_questions(questions).select(
        "question_id", intent(t).alias("intent"), price_change(t).alias("price_change_pct")
    )


def catalog_terms(catalog: DataFrame) -> DataFrame:
    """Searchable terms: lower-cased full names (tier 1) and their words longer
    than 3 characters (tier 2), each kept for the first product in code-point
    order that owns it.  Both tiers are reduced in one aggregation."""
    lname = F.lower(F.col("product"))
    words = F.transform(
        F.filter(F.split(lname, r"\s+"), lambda w: F.length(w) > 3),
        lambda w: F.struct(w.alias("term"), F.lit(2).alias("tier")),
    )
    entries = F.concat(F.array(F.struct(lname.alias("term"), F.lit(1).alias("tier"))), words)
    return (
        catalog.select("product", F.explode(entries).alias("e"))
        .groupBy(F.col("e.term").alias("term"), F.col("e.tier").alias("tier"))
        .agg(F.min("product").alias("product"))
    )


def _grams(text: Column, length: int) -> Column:
    """Array of (pos, gram) for every start position of a ``length`` gram."""
    n = F.length(text) - F.lit(length - 1)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(0)))
    return F.filter(
        F.transform(positions, lambda i: F.struct(i.alias("pos"), F.substring(text, i, length).alias("gram"))),
        lambda s: s["pos"] >= 1,
    )


def _first_grams(term: Column) -> Column:
    """(gram, off) for the first occurrence of every GRAM-character gram of a term."""
    grams = F.transform(F.sequence(F.lit(1), F.length(term) - F.lit(GRAM - 1)), lambda i: F.substring(term, i, GRAM))
    with_pos = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), (i + 1).alias("off")))
    return F.filter(with_pos, lambda s: F.array_position(grams, s["gram"]) == s["off"])


def term_index(catalog: DataFrame) -> DataFrame:
    """Every searchable term with its join key.

    A term of at least GRAM characters is keyed by its rarest gram (fewest
    terms share it) with the gram's offset; a shorter term is keyed by its
    first character (``short`` true, offset 1).  Grams are listed once per
    term inside the row, so only the gram counts and the per-term choice
    shuffle.
    """
    terms = catalog_terms(catalog)
    long_grams = (
        terms.where(F.length("term") >= GRAM)
        .select("term", "tier", "product", F.explode(_first_grams(F.col("term"))).alias("g"))
        .select("term", "tier", "product", F.col("g.gram").alias("gram"), F.col("g.off").alias("off"))
        .withColumn("freq", F.count(F.lit(1)).over(Window.partitionBy("gram")))
        .groupBy("term", "tier", "product")
        .agg(F.min_by(F.struct("gram", "off"), F.struct("freq", "off")).alias("k"))
        .select(F.col("k.gram").alias("key"), F.col("k.off").alias("off"), "term", "tier", "product",
                F.lit(False).alias("short"))
    )
    short = terms.where(F.length("term") < GRAM).select(
        F.substring("term", 1, 1).alias("key"), F.lit(1).alias("off"), "term", "tier", "product",
        F.lit(True).alias("short"),
    )
    return long_grams.unionByName(short)


def _positions(text: Column) -> Column:
    """Array of (pos, gram) for every position, the gram being up to GRAM characters."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(positions, lambda i: F.struct(i.alias("pos"), F.substring(text, i, GRAM).alias("gram")))


def link_products(questions: DataFrame, catalog: DataFrame,
                  stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """At most one product per question: a full-name match beats a word match.

    Text positions are exploded once.  Terms of at least GRAM characters meet
    them on their rarest gram; the rare names shorter than that meet the
    positions that start with their first character.  Every candidate is
    verified by one substring test.  ``stage`` may store the term index (one
    row per catalog term) so that both joins read it instead of recomputing
    the catalog, and so that its measured size decides the join strategy.
    """
    qs = unique_questions(questions).select("question_id", F.lower(F.col("text")).alias("t"))
    index = term_index(catalog)
    if stage is not None:
        index = stage(index)
    long_terms = index.where(~F.col("short")).withColumnRenamed("key", "gram")
    short = index.where(F.col("short")).withColumnRenamed("key", "first")
    text_pos = qs.select("question_id", F.explode(_positions(F.col("t"))).alias("g")).select(
        "question_id", F.col("g.pos").alias("pos"), F.col("g.gram").alias("gram")
    )
    long_hits = text_pos.join(long_terms, "gram")
    # Positions are narrowed to the first characters of short names (a set no
    # larger than the number of distinct characters, so broadcasting it is
    # safe) before meeting the short names themselves.
    first_chars = F.broadcast(short.select("first").distinct())
    short_pos = text_pos.withColumn("first", F.substring("gram", 1, 1)).join(first_chars, "first", "left_semi")
    short_hits = short_pos.join(short, "first")
    cols = ["question_id", "pos", "off", "term", "tier", "product"]
    # The text comes back only for candidates, not for every position.
    cand = long_hits.select(*cols).unionByName(short_hits.select(*cols)).join(qs, "question_id")
    start = F.col("pos") - F.col("off") + 1
    hits = cand.where((start >= 1) & (F.substring(F.col("t"), start, F.length(F.col("term"))) == F.col("term")))

    best = hits.groupBy("question_id").agg(
        F.min(F.when(F.col("tier") == 1, F.col("product"))).alias("p1"),
        F.min(F.when(F.col("tier") == 2, F.col("product"))).alias("p2"),
    )
    out = qs.select("question_id").join(best, "question_id", "left")
    return out.select(
        "question_id",
        F.coalesce(F.col("p1"), F.col("p2")).alias("product_name"),
        F.when(F.col("p1").isNotNull(), F.lit(1)).when(F.col("p2").isNotNull(), F.lit(2)).cast("int").alias("match_tier"),
    )


def question_enrichment(tags: DataFrame, links: DataFrame, risk: DataFrame) -> DataFrame:
    """Tags, linked product and that product's risk level per question."""
    r = risk.select(F.col("product").alias("product_name"), "risk_level")
    return tags.join(links.select("question_id", "product_name"), "question_id").join(r, "product_name", "left").select(
        "question_id", "intent", "price_change_pct", "product_name", "risk_level"
    )


def question_topics(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("intent", "product_name").agg(
        F.count_distinct("question_id").alias("questions"), F.max("risk_level").alias("risk_level")
    )
