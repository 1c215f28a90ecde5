"""Licence scan: texts and lines whose canonical form is a known licence or notice.

The canonical form is lower case, without punctuation and copyright lines, and with
one spelling for words that have several.  Its SHA-256 digest is joined to the
digests of the known texts.  A whole document is looked up, and each of its lines and
paragraphs, because the notices of some licences are wrapped over several lines.

Defined results: a null or empty text has no licence.  Repeated rows are each
reported.  Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.licence_texts import LICENCES, LONG_TEXTS
from shelfscope.llm.tables import read, whole_text

#: Equivalent spellings, each with the one that the canonical form uses.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization", "authorised": "authorized",
    "cancelled": "canceled", "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "labour": "labor",
    "licence": "license", "licences": "licenses", "licenced": "licensed", "merchantibility": "merchantability",
    "noncommercial": "non commercial", "organisation": "organization", "percent": "per cent", "programme": "program",
    "sublicence": "sublicense", "whilst": "while", "wilful": "willful",
}
RESPELLED = r"\b(?:" + "|".join(SPELLINGS) + r")\b"
COPYRIGHT_LINE = r"^[^\p{L}\n]*(?:copyright\s*(?:\(c\)|©|[0-9<\[{])|\(c\)\s*[0-9]|©|all rights reserved[.\s]*$)"


def canonical_line(line: Column) -> Column:
    """One line in canonical form: empty for copyright lines and lines without a letter or digit."""
    line = F.lower(line)
    words = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
    respelled = F.concat(F.lit(" "), F.replace(words, F.lit(" "), F.lit("  ")), F.lit(" "))
    for other, one in SPELLINGS.items():
        respelled = F.replace(respelled, F.lit(f" {other} "), F.lit(f" {one} "))
    respelled = F.trim(F.replace(respelled, F.lit("  "), F.lit(" ")))
    return F.when(line.rlike(COPYRIGHT_LINE), "").when(words.rlike(RESPELLED), respelled).otherwise(words)


def digests(rows: DataFrame, key: str) -> DataFrame:
    """(key, whole, digest): of the whole text, and of each different line and paragraph."""
    words = F.array_join(F.filter("lines", lambda x: x != ""), " ")
    paragraphs = F.transform(F.split(F.array_join("lines", "\n"), "\n\n+"), lambda x: F.trim(F.translate(x, "\n", " ")))
    parts = F.array_union(F.array_remove("lines", ""), F.array_remove(F.array_except(paragraphs, F.array("words")), ""))
    return (
        rows.select(key, whole_text().alias("text"))
        .select(key, F.transform(F.split("text", "\n"), canonical_line).alias("lines"))
        .withColumn("words", words)
        .where("words != ''")
        .select(key, F.explode(F.concat(
            F.array(F.struct(F.lit(True).alias("whole"), F.col("words"))),
            F.transform(parts, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("words"))),
        )).alias("x"))
        .select(key, "x.whole", F.sha2("x.words", 256).alias("digest"))
    )


def known_digests(licences: DataFrame) -> DataFrame:
    """(digest, licence) of known texts, given as (licence, text), and of LONG_TEXTS."""
    long = F.array(*(F.struct(F.lit(digest).alias("digest"), F.lit(name).alias("licence")) for name, digest in LONG_TEXTS))
    known = digests(licences, "licence").where("whole").select("digest", "licence")
    return known.union(licences.sparkSession.range(1).select(F.inline(long))).groupBy("digest").agg(F.min("licence").alias("licence"))


def scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Per document the licence that it is as a whole, if any, and those that its lines name."""
    found = (
        digests(docs, "doc_id").join(known_digests(licences), "digest")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
             F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    )
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    return scan(read(spark, folder, "documents"), known_licences(spark))


def known_licences(spark: SparkSession) -> DataFrame:
    """The texts of LICENCES as a table; Spark knows its size, so it can tell that the digests are worth a broadcast."""
    rows = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in LICENCES))
    return spark.range(1).select(F.inline(rows))
