"""Quality rules: text statistics, then a log-likelihood ratio against trusted text.

Every word and every pair of neighbouring words is hashed into a bucket; the number
of buckets grows with the size of the texts, so that rare text is judged alike in
small and large corpora.  Two multinomials over the buckets are counted: one of all
documents, one of trusted documents.  A document's score is the mean over its
n-grams of log(trusted probability / corpus probability): around zero for text
like the trusted one, far below for text that the trusted documents do not hold.

Defined results: a null or empty text has no words, fails the base rules and is
not kept.  Repeated rows are each scored.  Without trusted documents every
ratio is zero, so the base rules alone decide.  Columns of the input other than
the id and the text are never read, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, whole_text

OTHER_GAPS = "\t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
#: Buckets of hashed n-grams at least.
BUCKETS = 1 << 14
#: Bytes of text for each further bucket, which hold about 30 n-grams not seen before.  With few, a
#: document is judged mostly by whether it is itself trusted; with very many, by the average of the corpus.
TEXT_PER_BUCKET = 512
#: Buckets whose texts, some 256 MB, one task counts.  A task sends on one row for each bucket that it
#: meets, so few large tasks shuffle far less than many small ones.
BUCKETS_PER_TASK = 1 << 19
#: Neighbouring buckets whose ratios travel as one array, at eight bytes each.
SPAN = 1 << 12
#: Ratios of up to so many buckets, just under a gigabyte, are sent to every executor; more are joined by a shuffle.
BROADCAST_BUCKETS = 120_000_000
#: Up to so many trusted ids, some 100 MB, are sent to every executor; more are joined by a shuffle.
SENT_IDS = 4_000_000
#: Lowest mean log ratio of a document that is kept.
MIN_RATIO = -0.08


def _replaced(text: Column, characters: str, by: str) -> Column:
    return reduce(lambda so_far, x: F.replace(so_far, F.lit(x), F.lit(by)), characters, text)


def words_of(text: Column) -> Column:
    """The words between white space; a split at single spaces takes half the time of a pattern."""
    return F.array_remove(F.split(_replaced(text, OTHER_GAPS, " "), " "), "")


def _repeat_words(hashes: str) -> Column:
    """Words inside a three-word window whose words occur as a window twice or more.

    `hashes` names the 64-bit hashes of the words; windows are compared by a hash of
    those.  Only texts with a repeated window sort theirs: first as numbers that hold 34
    bits of the hash and the position, which sorts fast and leaves few windows to compare in full.
    """
    windows = f"""transform(slice({hashes}, 1, greatest(size({hashes}) - 2, 0)),
        (x, i) -> xxhash64(x, get({hashes}, i + 1), get({hashes}, i + 2)))"""
    return F.expr(f"""
        transform(array({windows}), h ->
            CASE WHEN size(array_distinct(h)) = size(h) THEN 0L
                 ELSE transform(array(sort_array(transform(h, (x, i) -> shiftleft(shiftright(x, 30), 30) + i))), near ->
                    transform(array(sort_array(transform(
                        filter(near, (x, i) -> shiftright(x, 30) = shiftright(get(near, i - 1), 30)
                                            OR shiftright(x, 30) = shiftright(get(near, i + 1), 30)),
                        x -> struct(get(h, cast(x & {(1 << 30) - 1} AS int)) AS h, cast(x & {(1 << 30) - 1} AS int) AS at)))), s ->
                    aggregate(
                        sort_array(array_remove(
                            transform(s, (x, i) -> if(x.h = get(s, i - 1).h OR x.h = get(s, i + 1).h, x.at, -1)), -1)),
                        struct(0L AS n, 0 AS upto),
                        (a, at) -> struct(a.n + at + 3 - greatest(a.upto, at) AS n, at + 3 AS upto),
                        a -> a.n))[0])[0]
            END)[0]""")


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the hash of its text and the counts that the base rules use."""
    lines = F.filter(F.split(F.col("text"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
        .withColumn("words", words_of(F.col("text")))
        .withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x)))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.size("words").cast("long").alias("n_words"),
            F.length(_replaced(F.col("text"), OTHER_GAPS + " ", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
            _repeat_words("hashes").alias("n_repeat_words"),
        )
    )


def bucket_count(docs: DataFrame) -> int:
    """The number of buckets; it grows with the texts."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(BUCKETS, size // TEXT_PER_BUCKET)


def _in_buckets(docs: DataFrame, buckets: int, *others: str) -> DataFrame:
    """(doc_id, text_hash, others, bucket): a row for every word and every pair of neighbouring words.

    Words become rows before they are hashed, which is faster than hashing inside arrays.
    """
    kept = ["doc_id", "text_hash", *others]
    return (
        docs.select("doc_id", whole_text().alias("text"), *others)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), *others, words_of(F.col("text")).alias("words"))
        .select(*kept, "words", F.posexplode("words").alias("at", "word"))
        .select(*kept, F.explode(F.array(
            F.xxhash64("word"),
            F.expr("if(at + 1 < size(words), xxhash64(xxhash64(word), xxhash64(get(words, at + 1))), null)"),
        )).alias("ngram"))
        .where("ngram IS NOT NULL")
        .select(*kept, F.pmod("ngram", F.lit(buckets)).alias("bucket"))
    )


def ratio_weights(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """(bucket, weight): log(trusted / corpus) of every bucket that the documents use.

    The trusted counts are smoothed towards the corpus, by one count for an average
    bucket, so that few trusted documents leave the ratios near zero.

    `docs` has doc_id and text, `trusted` the doc_id of trusted documents.
    """
    chosen = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("is_trusted", F.lit(1))
    # ids are joined to the texts, which take a fraction of the room of their n-grams
    small = chosen.limit(SENT_IDS + 1).count() <= SENT_IDS
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen) if small else chosen, "doc_id", "left")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, buckets // BUCKETS_PER_TASK)
    counts = (
        _in_buckets(marked.coalesce(tasks), buckets, "is_trusted")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("corpus"), F.count("is_trusted").alias("target"))
        .checkpoint()
    )
    totals = counts.agg(F.sum("corpus").alias("all_corpus"), F.sum("target").alias("all_target"))
    return counts.crossJoin(F.broadcast(totals)).select("bucket", F.expr(f"""
        if(all_target = 0, 0D,
            ln((target + {buckets} * (corpus / all_corpus)) / (all_target + {buckets}) / (corpus / all_corpus))) AS weight"""))


def in_spans(weights: DataFrame) -> DataFrame:
    """(span, weights): the weights of SPAN neighbouring buckets by their place, zero for buckets without one."""
    placed = F.struct(F.expr(f"cast(bucket % {SPAN} AS int) AS at"), "weight")
    return (
        weights.groupBy(F.expr(f"bucket div {SPAN}").alias("span")).agg(F.sort_array(F.collect_list(placed)).alias("used"))
        .select("span", F.expr("""
            flatten(transform(used, (x, i) ->
                concat(array_repeat(0D, x.at - coalesce(get(used, i - 1).at, -1) - 1), array(x.weight)))) AS weights"""))
    )


def mean_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, text_hash, ratio) of every different document with words; copies of a row share one mean."""
    buckets = bucket_count(docs)
    weights = ratio_weights(docs, trusted, buckets)
    ngrams = _in_buckets(docs, buckets)
    if buckets <= BROADCAST_BUCKETS:
        weighted = (
            ngrams.withColumn("span", F.expr(f"bucket div {SPAN}")).join(F.broadcast(in_spans(weights)), "span")
            .withColumn("weight", F.expr(f"get(weights, cast(bucket % {SPAN} AS int))"))
        )
    else:
        weighted = ngrams.join(weights, "bucket")
    return weighted.groupBy("doc_id", "text_hash").agg(F.avg("weight").alias("ratio"))


def score_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics, base verdict, mean log ratio and final verdict of every document."""
    ratios = mean_ratios(docs, trusted).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "ratio")
    return (
        text_statistics(docs)
        .join(ratios, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words").alias("base_failed"),
            F.coalesce("ratio", F.lit(0.0)).alias("ratio"), "text_hash",
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO))
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that reviewers marked as good."""
    return read(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return score_documents(read(spark, folder, "documents"), trusted_documents(spark, folder))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the rules, with all their columns; documents without an id and repeated ones too."""
    # checkpointed, because a filter above the scores would be pushed down and compute them anew for every word
    verdicts = score_documents(docs, trusted_documents(spark, folder)).select("doc_id", "text_hash", "kept").checkpoint()
    good = verdicts.where("kept").select(F.col("doc_id").alias("good_id"), F.col("text_hash").alias("good_text"))
    same = docs["doc_id"].eqNullSafe(good["good_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == good["good_text"])
    return docs.join(good, same, "left_semi")
