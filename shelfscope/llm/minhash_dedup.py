"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Its signature keeps the low bits of
the minima of many hash functions.  Documents that share all minima of a band
are candidates; bit counts of their signatures, corrected for chance collisions,
leave those that may reach the similarity; the full sets decide.  Documents with equal sets
are compared once.  Groups of candidates are cut into tiles, and each pair of
tiles is compared in a task of its own, whatever the size of the group.

A pair at the similarity asked for shares no band, or too few bits, with a
chance of about one in ten thousand million.

Defined results: a null or empty text has an empty set and is linked with nothing.
Repeated rows are copies of each other.  Documents without an id join their group, whose id is
the least of the others.  Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.minhash_signatures import Signatures, least_matches, matches
from shelfscope.llm.tables import read, whole_text

SHINGLE_WORDS = 3
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 85
BANDS, ROWS = 32, 4
#: Chance that the bit counts miss a pair at that similarity.
RISK = 1e-10
#: Documents and shingles of one tile.
TILE_DOCS, TILE_SHINGLES = 1024, 1 << 21
#: Shingles whose occurrences are multiplied at a time.
COLUMNS = 1 << 12


def sign(docs: DataFrame, signatures: Signatures) -> DataFrame:
    """Signature, band keys and a digest of the set of every document; node names the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, packed, keys = [], [], [], []
            for text in batch.column(1):
                shingles = signatures.shingles(text.as_py())
                minima = signatures.minima(shingles)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None)
                packed.append(signatures.pack(minima).tobytes())
                keys.append(signatures.band_keys(minima).view(np.int64))
            ends = pa.array(np.arange(len(keys) + 1) * signatures.bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(packed, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))],
                ["node", "n_shingles", "digest", "signature", "keys"],
            )

    rows = with_node(docs).select("node", "text")
    kind = rows.schema["node"].dataType.simpleString()
    return rows.mapInArrow(run, f"node {kind}, n_shingles long, digest binary, signature binary, keys array<long>")


def with_node(docs: DataFrame) -> DataFrame:
    """Names each row by id and text, so that rows sharing an id stay apart; those without id come last."""
    text = whole_text()
    node = F.struct(F.isnull("doc_id").alias("nameless"), F.col("doc_id").alias("doc_id"), F.xxhash64(text).alias("text"))
    return docs.select(node.alias("node"), text.cast("binary").alias("text"))


def candidate_tiles(classes: DataFrame) -> DataFrame:
    """Each candidate with the pairs of tiles it is compared in.

    Bands that bring together the same documents count once.
    """
    members = classes.select("node", "n_shingles", F.posexplode("keys").alias("band", "key"))
    hashed = [F.expr(f"bit_xor(xxhash64(node, {i}))").alias(f"group_{i}") for i in (1, 2)]
    groups = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), *hashed)
    groups = groups.where("n > 1").groupBy("group_1", "group_2").agg(
        F.min(F.struct("band", "key")).alias("at"), F.expr(f"CAST(max(greatest(ceil(n / {TILE_DOCS}), ceil(size / {TILE_SHINGLES}))) AS int)").alias("tiles")
    )
    return (
        members.join(groups.select("at.*", "tiles"), ["band", "key"])
        .withColumn("own", F.expr("CAST(pmod(xxhash64(node), tiles) AS int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node",
                (F.col("own") > F.col("other")).alias("upper"))
    )


def common_shingles(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Sizes of the intersections of the first `split` sets with the others."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    found = np.zeros((split, len(sets) - split), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[part], column[part] - start] = 1
        found += holds[:split] @ holds[split:].T
    return found.astype(np.int64)


def forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links of a matrix that connect what all of them connect; left and right number its rows and columns."""
    label = np.arange(max(left.max(), right.max()) + 1)
    kept = []
    for i, row in zip(left, linked):
        for j in right[row]:
            if label[i] != label[j]:
                kept.append((int(i), int(j)))
                label[label == label[j]] = label[i]
    return kept


def links(docs: DataFrame, classes: DataFrame, signatures: Signatures, similarity: int) -> DataFrame:
    """(a, b) links that connect all documents of at least that similarity."""
    least = least_matches(similarity / 100, signatures.bands * signatures.rows, RISK)

    def compare(tiles: pa.Table) -> pa.Table:
        node, upper = tiles.column("node").combine_chunks(), tiles.column("upper").to_numpy()
        packed = np.frombuffer(b"".join(tiles.column("signature").to_pylist()), np.uint64).reshape(len(node), -1)
        left, right = np.flatnonzero(~upper), np.flatnonzero(upper)
        if not len(right):  # a tile with itself
            right = left
        near = matches(packed[left], packed[right]) >= least
        near &= left[:, None] != right
        left, right, near = left[near.any(axis=1)], right[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
        found = []
        if len(left):
            text = tiles.column("text")
            sets = {i: signatures.shingles(text[i].as_py()) for i in np.union1d(left, right).tolist()}
            sizes = [np.array([len(sets[i]) for i in side.tolist()]) for side in (left, right)]
            common = common_shingles([sets[i] for side in (left, right) for i in side.tolist()], len(left))
            union = sizes[0][:, None] + sizes[1] - common
            found = forest(near & (100 * common >= similarity * union), left, right)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table([node.take(pa.array(a)), node.take(pa.array(b))], ["a", "b"])

    # most documents are in no tile, so that their signatures and texts join last
    tiles = candidate_tiles(classes).join(classes.select("node", "signature"), "node").join(with_node(docs), "node")
    kind = tiles.schema["node"].dataType.simpleString()
    return tiles.groupBy("band", "key", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document; one of each component is kept."""
    signatures = Signatures(shingle_words, BANDS, ROWS)
    signed = sign(docs, signatures).checkpoint()
    # documents with equal sets are one node, named by the least of them
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("node").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "keys"))
    )
    roots = connected_components(links(docs, classes, signatures, similarity))
    names = classes.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("first"))
    found = signed.select("node", "n_shingles", "digest").join(names, "digest", "left")
    return found.select(
        "node.doc_id", "n_shingles", F.coalesce("first.doc_id", "node.doc_id").alias("component_id"),
        F.coalesce(F.col("node") == F.col("first"), F.lit(True)).alias("kept"),
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read(spark, folder, "documents"))
