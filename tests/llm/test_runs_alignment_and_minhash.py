"""Periodic runs, token alignment and MinHash near-duplicates against brute-force versions, on texts made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest

from shelfscope.llm.minhash_dedup import near_duplicates
from shelfscope.llm.perfect_hash import PerfectHash
from shelfscope.llm.periodic_runs import find_runs, number_words, periodic_runs, run_report
from shelfscope.llm.personal_data import mask_personal_data
from shelfscope.llm.quality_rules import keep_good_documents
from shelfscope.llm.token_alignment import align_documents, byte_tokens, piece_bytes

# The extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, node string, digest int, groups string, runs int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "n", 1, None, 2) for i, t in texts], SCHEMA).repartition(3)


def runs_by_scanning(words):
    """Every stretch of three or more smallest periods."""
    found, n = [], len(words)
    for p in range(1, n // 3 + 1):
        at = p
        while at < n:
            if words[at] != words[at - p]:
                at += 1
                continue
            start = at - p
            while at < n and words[at] == words[at - p]:
                at += 1
            if at - start >= 3 * p and not any(all(words[i] == words[i - q] for i in range(start + q, at)) for q in range(1, p)):
                found.append((start, at - start, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_a_scan_of_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(1500):
        words = [rng.randrange(letters) for _ in range(rng.randrange(90))]
        if words:
            first, period = rng.randrange(len(words)), rng.randrange(1, 12)
            for i in range(first + period, len(words)):
                words[i] = words[i - period]
        assert find_runs(number_words(words)) == runs_by_scanning(words), words


def test_runs_are_reported_and_collapsed(spark):
    texts = [(1, "x " + "a b c " * 9 + "y"), (2, None), (3, " \n"), (4, "a b c " * 7 + "a b"), (5, "no run here"), (5, "no run here"), (None, "la " * 24)]
    docs = documents(spark, texts)
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert collections.Counter(map(str, found)) == collections.Counter(map(str, [
        (1, [(1, 27, 3)], "x a b c y"), (2, [], ""), (3, [], ""), (4, [], "a b c " * 7 + "a b"), (5, [], "no run here"),
        (5, [], "no run here"), (None, [(0, 24, 1)], "la")]))
    report = {r.doc_id: r for r in run_report(periodic_runs(docs)).collect()}
    assert (report[1].n_runs, report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 1, 27, 3, 9000)
    assert report[2].start is None and report[2].runs_sha256 == report[3].runs_sha256
    assert run_report(periodic_runs(docs.limit(0))).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).choice(1 << 31, 20_000, replace=False)
    hashed = PerfectHash(keys)
    assert sorted(hashed.numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        hashed.numbers(np.array([(1 << 31) + 5]))
    assert len(PerfectHash(keys[:0]).numbers(keys[:0])) == 0


def test_alignment_equals_whole_texts_encoded_by_both_libraries(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    texts = [
        "The cat sat on the mat, the cat sat.", "", None, " two  spaces ", "lines\n\nand\ttabs \n", "<s> a</s> <unk> <|endoftext|>", "▁ a▁b",
        "Ünï cödé 中文 🙂 ﬁ", "\x1c!\x1c a\x85b\xa0 c", "   ", "the the the", "unbroken" * 500, "the the the",
    ]
    a_of, pieces = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_of.encode_special_tokens = True
    a_bytes, b_bytes = {i: x for x, i in byte_tokens(byte_file).items()}, piece_bytes(pieces)
    aligned = []
    for text in texts:
        a, b = (a_of.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        ends = [list(np.cumsum([len(x) for x in row])) for row in ([a_bytes[i] for i in a], [b_bytes[i] or b"" for i in b])]
        if not text or b"".join(b_bytes[i] or b"" for i in b) != (" " + text).encode():
            a, b, ends = [], [], [[], []]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        links = [(a[ends[0].index(c)], b[ends[1].index(c)]) for c in cuts]
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, own) if low < e <= high) for ids, own in zip((a, b), ends)) for low, high in zip([0, *cuts], cuts)]
        aligned.append((len(a), len(b), links, ";".join(groups)))
    counts = collections.Counter(link for *_, links, _ in aligned for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = {
        i: (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for i, (n_a, n_b, links, groups) in enumerate(aligned)
    }
    docs = documents(spark, enumerate(texts))
    assert {r[0]: tuple(r)[1:] for r in align_documents(docs, byte_file, piece_file).collect()} == want
    assert align_documents(docs.limit(0), byte_file, piece_file).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    base = [rng.choice(words) for _ in range(150)]
    texts = {0: None, 1: "", 2: "one two", 3: "One TWO", 4: "one", 5: "one two three", 6: " ".join(base), 7: " ".join(base).upper()}
    for i in range(8, 70):  # copies of one text with more and more changes
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts[i] = " ".join(copy)
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        n = min(3, len(own))
        sets[i] = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
    first = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = {k: low if v == high else v for k, v in first.items()}
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(documents(spark, texts.items())).collect()}
    assert found == {i: (len(sets[i]), first[i], first[i] == i) for i in texts}
    odd = near_duplicates(documents(spark, [(None, "a b c d"), (7, "a b c d"), (7, "x y z"), (7, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in odd) == [(0, 7, False), (7, 7, True), (7, 7, True), (7, 7, True)]
    assert near_duplicates(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_stages_keep_documents_without_id_and_columns_of_any_name(spark, scratch):
    good = " ".join("".join(random.Random(i).choices("abcdef", k=5)) for i in range(80))
    docs = spark.createDataFrame(
        [(None, good, 1, 2, 3), (None, "short", 1, 2, 3), (7, good, 4, 5, 6), (7, good + " mail me@example.org", 4, 5, 6)],
        "doc_id long, text string, id int, spans int, text_hash int",
    )
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.count() == 3
    masked = mask_personal_data(spark, docs, scratch)
    assert masked.columns == docs.columns
    assert sorted(r.text[-7:] for r in masked.collect() if r.doc_id == 7) == sorted([good[-7:], "[EMAIL]"])
