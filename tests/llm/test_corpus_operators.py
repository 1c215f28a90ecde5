"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import collections
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash

from shelfscope.llm import bwt, quality_rules, repeated_passages, simhash_dedup
from shelfscope.llm.bitplanes import block_within, pairs_within, planes
from shelfscope.llm.components import connected_components
from shelfscope.llm.decontamination import find_items, remove_contaminated
from shelfscope.llm.licence_scan import known_licences, scan
from shelfscope.llm.licence_texts import MIT
from shelfscope.llm.line_quality import score, train
from shelfscope.llm.main_text import extract
from shelfscope.llm.packing import pack
from shelfscope.llm.personal_data import find_personal_data, mask_personal_data
from shelfscope.llm.quality_rules import score_documents
from shelfscope.llm.token_files import read_tokens, with_checksums, write_tokens
from shelfscope.llm.tokens import encoder, tokenizer_file

# The extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, words string"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnorstu", k=rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up documents: copies, near copies, shared passages, odd white space, null and empty texts."""
    passage = sentence(1, 70)
    base = sentence(2, 300)
    long = "\n".join(sentence(100 + i, 25) for i in range(400))
    return {
        1: base, 2: base, 3: base.replace(" ", "  ", 1), 4: base + " end", 5: None, 6: "", 7: " \n\t ",
        8: sentence(3, 40) + "\n" + passage, 9: passage + "\n" + sentence(4, 90), 10: "one two", 11: "one two",
        12: "la " * 300, 13: long, 14: "Ünï cödé 中文 🙂 " + sentence(5, 60), 15: sentence(6, 80) + "\n" + sentence(6, 80),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, None, "k", "w") for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_removed_bytes_match_a_count_of_all_windows(docs, texts, empty):
    every = [(texts[1] or "").encode()] + [(t or "").encode() for t in texts.values()]
    counts = collections.Counter(t[i : i + 200] for t in every for i in range(len(t) - 199))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if counts[data[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), gone.sum()), i
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_crowded_anchors_give_the_same_bytes(docs, monkeypatch):
    want = sorted((r.doc_id, r.n_removed) for r in repeated_passages.remove_repeated(docs).collect())
    monkeypatch.setattr(repeated_passages, "CROWD", 1)
    assert sorted((r.doc_id, r.n_removed) for r in repeated_passages.remove_repeated(docs).collect()) == want


def test_merged_transforms_find_what_a_count_finds(monkeypatch):
    rng = random.Random(2)
    for _ in range(60):
        monkeypatch.setattr(bwt, "SHARD_SYMBOLS", rng.choice([1, 20, 1000]))
        length = rng.choice([1, 2, 3, 8, 16])
        parts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 40))) for _ in range(rng.randint(1, 7))]
        counts = collections.Counter(t[i : i + length] for t in parts for i in range(len(t) - length + 1))
        want = [[i for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1] for t in parts]
        assert [x.tolist() for x in bwt.repeated_starts(parts, length)] == want


def test_bit_planes_agree_with_popcounts():
    rng = np.random.default_rng(1)
    block = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    block[100:200] = block[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64))
    for radius in (0, 1, 4, 20, 35):
        want = np.bitwise_count(block[:50, None] ^ block[None, :]) <= radius
        assert (block_within(block[:50], planes(block), 300, radius) == want).all()
        assert (pairs_within(block[:150], block[150:], radius) == (np.bitwise_count(block[:150] ^ block[150:]) <= radius)).all()


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(101, 100), (100, 102), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("tile", [4096, 2])
def test_near_duplicates_match_all_pairs(docs, texts, empty, monkeypatch, tile):
    monkeypatch.setattr(simhash_dedup, "TILE", tile)

    def fingerprint(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_tokens_come_back_from_their_files(spark, docs, texts, empty, scratch):
    tokenizer = encoder(tokenizer_file()).tokenizer
    write_tokens(docs, tokenizer_file(), scratch + "/tokens")
    start = 0
    for r in sorted(with_checksums(read_tokens(spark, scratch + "/tokens")).collect(), key=lambda r: r.start):
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    write_tokens(empty, tokenizer_file(), scratch + "/none")


def test_words_encode_like_whole_texts():
    own, rng = encoder(tokenizer_file()), random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", ".", ",", "'s", "!", "é", "23", "\xa0", "\x1c", "中", "🙂", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert own.encode(text) == own.ids(text) + bytes(4), repr(text)


def test_packed_pieces_hold_every_id_once(docs, texts, empty):
    tokenizer = encoder(tokenizer_file()).tokenizer
    rows = pack(docs.dropDuplicates(["doc_id"]), tokenizer_file()).collect()
    sequences, found = collections.defaultdict(int), collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 1024
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert r.start == found[r.doc_id] and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
        found[r.doc_id] += r.length
    assert set(found) == set(texts)
    assert pack(empty, tokenizer_file()).count() == 0


def test_benchmark_items_are_found_and_clean_documents_stay(spark, empty, scratch):
    items = [(i, sentence(200 + i, 15 + 9 * i)) for i in range(6)] + [(6, "two words"), (7, None), (8, "")]
    changed = items[5][1].split()
    changed[3] = "other"
    held = [(i, sentence(300 + i, 50) + " " + t.upper() + " " + sentence(400 + i, 50)) for i, t in items[:7]]
    rows = held + [(20, " ".join(changed)), (21, sentence(9, 200)), (22, None), (23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_items(docs, table).collect()}
    assert got == {(i, i) for i in range(7)} | {(20, 5)}
    table.write.parquet(scratch + "/benchmark.parquet")
    assert {r.doc_id for r in remove_contaminated(spark, docs, scratch).collect()} == {21, 22, 23}
    assert find_items(empty, table).count() == 0 and find_items(docs, table.limit(0)).count() == 0


def test_personal_data_is_found_masked_and_learned(spark, empty):
    rows = [(i, f"w{'abcdefghijklmnop'[i]} reach me on +1 (555) 010-20{i:02d} soon") for i in range(12)]  # made-up numbers
    rows += [(20, "reach me on 555010-2099 soon"), (21, None), (22, ""), (23, "🙂 a@b.c%d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 x 4111 1111 1111 1111"),
             (24, "1-" * 50_000 + "x"), (25, "a" * 100_000), (25, "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [(s.start, s.kind, s.end) for s in got[23].base] == [(2, 0, 7), (7, 0, 13), (14, 1, 21), (22, 1, 29), (42, 2, 61)]
    assert len(got[20].base) == 0 and [(s.start, s.kind, s.end) for s in got[20].spans] == [(12, 3, 23)]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark, docs, "").collect()}
    assert masked[20] == "reach me on [PHONE] soon" and masked[21] is None and masked[25] == "a" * 100_000
    assert masked[23].startswith("🙂 [EMAIL][EMAIL] [IP].[IP] 300.1.1.1 x [CARD]")
    assert find_personal_data(empty).count() == 0


def test_quality_rules_count_like_plain_loops(docs, texts, empty):
    got = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id IN (1, 2, 14)").select("doc_id")).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert got[1].kept and not got[12].kept and not got[5].kept
    assert score_documents(empty, empty.select("doc_id")).count() == 0


@pytest.mark.parametrize("broadcast", [0, 1 << 21])
def test_junk_that_only_the_ratio_rejects(spark, monkeypatch, broadcast):
    """Made-up prose and junk, each with its own words; few buckets at first, as if the corpus were large."""
    monkeypatch.setattr(quality_rules, "BUCKETS", 16)
    monkeypatch.setattr(quality_rules, "BROADCAST_BUCKETS", broadcast, raising=False)
    rng = random.Random(5)
    prose, junk = sentence(50, 2000).split(), [f"{x}%%" for x in sentence(51, 200).split()]
    rows = [(i, " ".join(rng.choices(junk if i % 20 == 0 else prose, k=300))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_documents(table, table.where("doc_id % 20 > 9").select("doc_id")).collect()
    assert len(got) == 400 and not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 400, 20))


def test_ratios_of_many_buckets_are_sent_in_spans(spark, monkeypatch):
    """Most of the buckets stay unused; the n-grams themselves are not shuffled."""
    monkeypatch.setattr(quality_rules, "BUCKETS", 1 << 22)
    table = spark.createDataFrame([(i, sentence(i % 7, 60 + i)) for i in range(40)], "doc_id long, text string")
    trusted = table.where("doc_id % 3 = 0").select("doc_id")
    sent = quality_rules.mean_ratios(table, trusted)
    assert "SortMergeJoin" not in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(quality_rules, "BROADCAST_BUCKETS", 0)
    shuffled = {r.doc_id: r.ratio for r in quality_rules.mean_ratios(table, trusted).collect()}
    assert {r.doc_id: r.ratio for r in sent.collect()} == pytest.approx(shuffled, abs=1e-12) and len(set(shuffled.values())) > 7


def test_texts_in_many_parts_are_counted_by_few_tasks(spark):
    """Each task sends on a count for nearly every bucket, so their number must not follow the parts of the table."""
    parts = 8 * spark.sparkContext.defaultParallelism
    table = spark.createDataFrame([(i, sentence(i, 60)) for i in range(2 * parts)], "doc_id long, text string").repartition(parts).checkpoint()
    trusted = spark.range(5).withColumnRenamed("id", "doc_id")
    spark.sparkContext.setJobGroup("counting", "n-gram counts")
    try:
        quality_rules.ratio_weights(table, trusted, 1 << 14)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup("counting") for i in tracker.getJobInfo(job).stageIds]
    assert stages and max(x.numTasks for x in stages if x) < parts


def test_licence_texts_and_notices(spark, docs, empty):
    british = "Copyright (c) 2020 A. Writer\n\n" + MIT.replace(" ", "  ").replace("sublicense", "sublicence").lower()
    rows = [(1, british), (2, "Some words.\nReleased under the MIT Licence\nmore"), (3, None), (4, "nothing")]
    got = {r.doc_id: (r.licence, r.notices) for r in scan(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert scan(empty, known_licences(spark)).count() == 0


def test_wrapped_notices_and_long_licence_texts(spark):
    apache = '# Copyright 2020 A. Writer\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\n\ncode'
    gpl = (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n * More.")
    rows, expected = [("apache", apache), ("gpl", gpl)], {"apache": (None, ["Apache-2.0"]), "gpl": (None, ["GPL-3.0-or-later"])}
    for name, licence in {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}.items():
        if (path := Path("/usr/share/common-licenses", name)).exists():
            rows.append((name, path.read_text()))
            expected[name] = licence
    got = {r.doc_id: (r.licence, r.notices) for r in scan(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()}
    assert {k: v if k in ("apache", "gpl") else v[0] for k, v in got.items()} == expected


def test_main_text_leaves_out_what_stands_around_it(spark):
    words = "The river rose by two metres in one night, and the old bridge held."
    page = (f'<html><head><title>T</title></head><body><header><a href="/">Home</a></header><nav><li><a href="x">News</a></nav>'
            f'<div class="cookie-notice">{words}</div><article><h1>Flood &amp; bridge</h1><p>{words}<br>More<p>Short.'
            f'<aside>{words}</aside><script>var a="</p>";</script><div id="comments"><p>{words}</div></article>'
            f'<form>{words}</form><footer>{words}</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p <<>> \"")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract(pages).collect()}
    assert got[1] == f"Flood & bridge {words} More Short." and got[2] == got[3] == ""
    assert extract(pages.limit(0)).count() == 0


def test_main_text_of_pages_without_article_tags(spark):
    long = "The river rose by two metres in one night, and the old bridge held although the water reached the upper stones of its arches."
    links = '<div><a href="/">Home</a></div><div><a href="/n">News</a></div>'
    page = (f'<body>{links}<div>Menu</div>{links}<div><h1>Flood</h1><p>By a witness.</p><p>{long}</p><h2><a href="#b">The bridge</a></h2>'
            f'<p>{long}</p><p>It held.</p></div>{links}</body>')
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert extract(pages).first().text == f"Flood By a witness. {long} The bridge {long} It held."


def test_main_text_survives_layout_names_and_unclosed_elements(spark):
    words = "The river rose by two metres in one night, and the old bridge held."
    article = f'<article class="post comments-open"><p>{words}</p><div class="site-sidebar">Menu</div></article>'
    pages = spark.createDataFrame(list(enumerate([
        f'<head><title>T</title></head><body class="page has-sidebar">{article}</body>',
        f'<head><title>T</title><meta charset="utf-8"><body>{article}',
        f'<body><svg class="icon"/>{article}<svg><text>x</text></svg>',
        f'<body><button>{article}',
        f'<body class="sidebar"><div class="content-with-sidebar"><main id="comments">{words}</main></div>',
    ])), "page_id long, html string").selectExpr("page_id", "'u' AS url", "html")
    assert {r.page_id: r.text for r in extract(pages).collect()} == dict.fromkeys(range(5), words)


def test_line_quality_on_unseen_documents(spark, docs, empty):
    good = [(i, "\n".join(sentence(1000 * i + k, 20) for k in range(5)), 1) for i in range(60)]
    bad = [(100 + i, "\n".join((sentence(i, 2).upper() + "!! ") * 9 for _ in range(4)), 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    weights = train(table, table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    got = score(table.where("doc_id % 2 = 1"), *weights).join(table, "doc_id").collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in got)
    assert {r.doc_id: r.score for r in score(docs, *weights).collect()}[5] == 0 and score(empty, *weights).count() == 0
    with pytest.raises(ValueError, match="labelled"):
        train(table, table.where("quality = 1").select("doc_id", "quality"))
