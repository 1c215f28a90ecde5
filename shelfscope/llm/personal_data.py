"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers have formats of their own.
These matches are the seeds of a bootstrap.  The two words before a seed are a
pattern.  Patterns and the identifier-like strings that follow them form a graph,
on which scores go back and forth: a pattern scores the mean of its strings, a
string the best of its patterns, seeds always one.  Strings that are no seed but
follow a pattern of high score, proven by enough different seeds, are personal
data of the seeds' kind as well.

Defined results: positions count code points, ends are exclusive.  A null or
empty text has no spans.  Repeated rows are each reported; strings and seeds count
once however often they are repeated.  Other columns than doc_id and text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, whole_text

#: The formats, in the order in which spans that start together are listed. The
#: possessive quantifiers and look-behinds change no match, but keep long runs linear.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)){3}$"
#: A string that may be an identifier: five digits or more between letters, digits and joining marks.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?:[A-Za-z_-]*+[0-9]){5}[A-Za-z0-9_-]*+"
ROUNDS = 3
#: Lowest score of a pattern that finds new identifiers, and the different seeds it must have met.
MIN_SCORE = 0.8
MIN_SEEDS = 10


def _spans(kind: int, pattern: str, needs: str, valid: str = "true") -> str:
    """SQL for the spans of a format: (start, kind, end, value, context), in order.

    The pieces between the matches give their places.  The context is the last two
    words before a match, lower-cased, or null if the piece before it has fewer.
    Only texts that match `needs`, a cheap test, are searched.
    """
    context = r"regexp_extract(lower(right(x.gap, 80)), '(?:^|[\\s])([^\\s]+[\\s]+[^\\s]+)[\\s]*$', 1)"
    return f"""
        if(NOT text rlike '{needs}', CAST(array() AS {SPANS}),
        filter(aggregate(
            transform(array(struct(regexp_extract_all(text, r'{pattern}', 0) AS found, split(text, r'{pattern}', -1) AS gaps)),
                s -> zip_with(s.found, slice(s.gaps, 1, size(s.found)), (value, gap) -> struct(value, gap)))[0],
            struct(0 AS at, CAST(array() AS {SPANS}) AS out),
            (a, x) -> struct(a.at + length(x.gap) + length(x.value) AS at, concat(a.out, array(struct(
                a.at + length(x.gap) AS start, {kind} AS kind, a.at + length(x.gap) + length(x.value) AS end,
                x.value AS value, {context} AS context))) AS out),
            a -> a.out), x -> {valid}))"""


SPANS = "array<struct<start: int, kind: int, end: int, value: string, context: string>>"
DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
VALID = {
    "ip": f"x.value rlike r'{IP_PARTS}'",
    "card": f"length({DIGITS}) BETWEEN 12 AND 19 AND luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) BETWEEN 9 AND 15",
}
NEEDS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]"}
KINDS = list(FORMATS)


def search(docs: DataFrame) -> DataFrame:
    """Per row its id, the hash of its text, the spans in fixed formats and other identifier-like strings."""
    base = ", ".join(_spans(i, FORMATS[k], NEEDS[k], VALID.get(k, "true")) for i, k in enumerate(KINDS))
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .select("doc_id", "text", F.expr(f"concat({base})").alias("base"))
        .select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.sort_array("base").alias("base"),
            F.expr(_spans(-1, IDENTIFIER, "[0-9]", "true")).alias("others"),
        )
        .withColumn("others", F.expr("filter(others, o -> NOT exists(base, b -> b.start < o.end AND o.start < b.end))"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def learned_patterns(found: DataFrame) -> DataFrame:
    """(context, kind) of the patterns that are trusted to find new identifiers."""
    edges = (
        found.select(F.explode(F.concat("base", "others")).alias("x"))
        .where("x.context <> ''")
        .groupBy("x.context", F.xxhash64("x.value").alias("string"))
        .agg(F.max("x.kind").alias("kind"))
        .checkpoint()
    )
    seed = F.when(F.col("kind") >= 0, 1.0)
    scored = edges.withColumn("score", F.coalesce(seed, F.lit(0.0)))
    for _ in range(ROUNDS - 1):
        patterns = scored.groupBy("context").agg(F.avg("score").alias("pattern_score"))
        strings = edges.join(patterns, "context").groupBy("string").agg(F.max("pattern_score").alias("best"))
        scored = edges.join(strings, "string").select("context", "string", "kind", F.coalesce(seed, "best").alias("score"))
    return (
        scored.groupBy("context")
        .agg(F.avg("score").alias("score"), F.count(seed).alias("seeds"), F.mode(F.when(F.col("kind") >= 0, F.col("kind"))).alias("found_kind"))
        .where((F.col("score") >= MIN_SCORE) & (F.col("seeds") >= MIN_SEEDS))
        .select("context", "found_kind")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of the documents (doc_id, text_hash, base, spans); spans holds the learned ones as well."""
    found = search(docs).checkpoint()
    learned = (
        found.select("row", F.explode("others").alias("x"))
        .select("row", "x.*")
        .join(learned_patterns(found), "context")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.col("found_kind").alias("kind"), "end", "value", "context")).alias("more"))
    )
    return found.join(learned, "row", "left").select(
        "doc_id", "text_hash", "base", F.expr("if(more IS NULL, base, sort_array(concat(base, more)))").alias("spans")
    )


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', get(array({names}), x.kind), x.start, x.end)), ',')")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    counts = [F.expr(f"CAST(size(filter(base, x -> x.kind = {i})) AS long)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; n_chars follows the new text."""
    found = (
        find_personal_data(docs.select("doc_id", "text")).where("size(spans) > 0")
        .groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans"))
        .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_text"), "spans")
    )
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    masked = F.expr(f"""
        aggregate(spans, struct(0 AS upto, '' AS out),
            (a, x) -> if(x.start < a.upto, struct(greatest(a.upto, x.end) AS upto, a.out AS out), struct(x.end AS upto,
                concat(a.out, substring(row.text, a.upto + 1, x.start - a.upto), get(array({names}), x.kind)) AS out)),
            a -> concat(a.out, substring(row.text, a.upto + 1)))""")
    # a document travels as one column, so that its own columns may have any name
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(whole_text()).alias("text_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_text"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked)
    out = rows.join(found, same, "left").select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
