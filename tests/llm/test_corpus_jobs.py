"""The corpus jobs against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests. Every job also meets null columns, empty and long
texts, repeated rows, an empty table and extra columns.
"""

from __future__ import annotations

import json
import os
import random
import textwrap
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import (
    fingerprints,
    langid,
    licenses,
    mixing,
    near_duplicates,
    packing,
    permutations,
    repeats,
    resampling,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, size int"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base = [_prose(rng, rng.choice([3, 40, 120, 300])) for _ in range(30)]
    texts = list(base)
    for text in base[:15]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text, " ".join(words), f"{_prose(rng, 8)} {text} {_prose(rng, 8)}"]
    texts += [None, "", " \n\t", "One", _prose(rng, 6000), "x" * 5000, "ab " * 2000]
    made = [(i, t, rng.choice(["a", "b", None]), rng.choice(["s1", "s2", "s3", None]), len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return [*made, (None, base[0], "a", "s1", 1, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 7 != 0), 0) for i in range(40)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")


def test_empty_tables(spark, docs, labels):
    empty, no_labels = docs.limit(0), labels.limit(0)
    assert resampling.resampled(empty, no_labels).count() == 0
    assert langid.identify_languages(empty, langid.train_language_net(empty)).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert licenses.find_licenses(empty, licenses.NoticeClassifier([])).count() == 0
    assert mixing.mix_report(empty).count() == 0 and mixing.mix_documents(empty).count() == 0
    assert near_duplicates.duplicate_groups(empty).count() == 0
    assert fingerprints.fingerprint_edits(empty).count() == 0
    assert repeats.repeat_report(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert permutations.nearest_vectors(vectors, vectors).count() == 0


@pytest.mark.parametrize("common", [repeats.COMMON, 2, 0])
def test_repeats_match_brute_force(docs, rows, common):
    first, want = {}, {}
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows if r[0] is not None):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) < doc_id:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        want[doc_id] = (len(data), int(gone.sum()), spans, sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(docs, common).collect() if r[0] is not None}
    assert got == want
    assert sum(w[1] for w in want.values()) > 0


def test_a_common_phrase_is_dealt_to_many_buckets():
    rng = random.Random(11)
    phrase = "the same forty bytes in every document x"
    texts = [f"{_prose(rng, 6)} {phrase} {_prose(rng, 6)}".encode() for _ in range(400)]
    cut = [(i, *s) for i, t in enumerate(texts) for s in zip(*repeats.stretches(t))]
    doc, anchor, content, first, last = (np.array(c) for c in zip(*cut))
    table = pa.Table.from_batches(repeats._packed(np.zeros(len(doc), np.int64), [anchor, content, doc, first, last]))
    docs = pa.table({"doc_id": range(400), "text": [t.decode() for t in texts]})

    def largest(common: int) -> int:
        pieces = repeats._pieces(docs, repeats._compare_stretches(table, 1, common), 1000)
        return max(len(p) for p in pieces.column("piece").to_pylist())

    assert largest(1000) > 300  # in a few texts, the surroundings hold the anchor
    assert largest(100) < 130  # anchors of up to 100 stretches stay whole


def test_rows_that_share_an_id_can_differ_in_length(spark):
    rng = random.Random(12)
    long, passage = _prose(rng, 200), _prose(rng, 20)
    table = spark.createDataFrame([(1, f"{long} {passage}"), (2, f"{long[:700]} z {passage}"), (2, f"q {passage}")], "doc_id long, text string")
    for common in (repeats.COMMON, 0):
        got = {(r.doc_id, r.n_bytes): r.n_removed for r in repeats.repeat_report(table, common).collect()}
        assert got[1, len(f"{long} {passage}".encode())] == 0 and len(got) == 3 and min(sorted(got.values())[1:]) > 0


def test_maximal_repeats_give_all_occurrences():
    text = np.frombuffer(b"xabcdeyabcdezabcdq", np.uint8)
    groups = repeats.maximal_repeats(text, np.arange(len(text)), np.full(len(text), len(text)), least=3)
    assert sorted((depth, sorted(g.tolist())) for g, depth in groups) == [(4, [1, 7, 13]), (5, [1, 7])]


@pytest.mark.parametrize("width", [4, 5])
def test_duplicate_groups_match_brute_force(docs, rows, width):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.duplicate_groups(docs, width).collect() if r.doc_id is not None}
    assert got == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def test_targets_are_met(docs, rows):
    got = mixing.mix_report(docs).collect()
    total = sum(r["size"] for r in got)
    targets = {r["source"]: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    taken = Counter()
    for r in got:
        taken[r["source"]] += r.taken
        assert r.taken <= 3 * r["size"]
    largest = max(r["size"] for r in got)
    assert all(abs(taken[s] - t) <= largest for s, (_, t) in targets.items())
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in got)


def test_packing_keeps_every_word_and_rule(docs, rows):
    got = packing.pack_documents(docs, capacity=700).collect()
    words = Counter(w for r in got for w in r.text.split())
    assert words == Counter(w for r in rows for w in (r[1] or "").split())
    text = {r[0]: "".join((r[1] or "").lower().split()) for r in rows}
    for r in got:
        assert r.n_words == sum(p.n_words for p in r.parts) <= 700
        held = [text[p.doc_id] for p in r.parts if p.doc_id is not None]
        assert len(set(held)) == len(held)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = _prose(random.Random(9), 100).split()
    copies = [" ".join([*words[: 10 * i], "changed", *words[10 * i + 1 :]]) for i in range(8)]
    others = [_prose(random.Random(i), 100) for i in range(8)]
    made = [(i, t, "a", f"s{i}", len(t), "k", 1) for i, t in enumerate(copies + others)]
    spark.createDataFrame(made, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = packing.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(p.doc_id for r in got for p in r.parts) == list(range(16))
    assert all(sum(p.doc_id < 8 for p in r.parts) <= 1 for r in got)


def test_similar_groups_match_all_pairs():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 60, rng.integers(1, 60), dtype=np.uint64)) for _ in range(60)]
    common = rng.integers(0, 1 << 60, 30, dtype=np.uint64)
    for base in sets[:25]:
        changed = base.copy()
        changed[: len(base) // 9] = rng.integers(0, 1 << 60, len(base) // 9)
        sets += [np.unique(changed), np.unique(np.append(base, common)), base]
    sets += [np.array([], np.uint64)] * 2
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if both and 100 * both >= 80 * (len(a) + len(b) - both):
                root = [root[i] if r == root[j] else r for r in root]
    got = packing.similar_groups(sets).tolist()
    assert len(set(zip(root, got))) == len(set(root)) == len(set(got)) < len(sets) - 25


def test_a_far_document_costs_one_pass_over_its_bucket():
    near = np.arange(100, dtype=np.uint64)
    sets = [np.append(near, np.uint64(200 + i)) for i in range(5)] + [np.append(near[:90], np.uint64(300))]
    asked = np.array([False] * 5 + [True])
    assert near_duplicates.joining_links(np.array([0, 0, 0, 0, 0, 5]), sets, 80, asked) == [(5, 0)]
    assert near_duplicates.joining_links(np.array([0, 0, 0, 0, 0, 5]), sets, 90, asked) == []


def test_chains_within_a_bucket_are_found_in_blocks_of_any_size(spark):
    # Each text is close to the next ones only, so most links are not with the first of a bucket.
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 200]) for i in range(0, 200, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_duplicates.BLOCK, 3):
        assert {r.component_id for r in near_duplicates.duplicate_groups(docs, block=block).collect()} == {0}


@pytest.mark.parametrize("sources", [["one"], ["most"] * 3 + ["b", "c"], [f"s{i}" for i in range(20)]])
def test_sequences_are_full_whatever_the_sources(spark, sources):
    rng = random.Random(7)
    made = [(i, _prose(rng, rng.choice([20, 90, 250, 600])), "a", sources[i % len(sources)], 1, "k", 1) for i in range(900)]
    got = packing.pack_documents(spark.createDataFrame(made, SCHEMA)).collect()
    full = sum(r.n_words for r in got) / (packing.SEQUENCE_WORDS * len(got))
    assert full > 0.95


def test_text_without_spaces_is_bounded(spark):
    texts = ["\u6c34\U00020000" * 6000, "x" * 90000, "\n" * 50000 + "end", "a b " * 3000, "word " * 99 + "\u6c34" * 3000]
    for text in texts:
        pieces = packing.cut_text(text, 100)
        assert "".join(pieces) == text
        assert all(packing.n_words(len(p.split()), len(p.encode())) <= 100 for p in pieces)
    rows = [(i, t, "a", "s", 1, None, None) for i, t in enumerate(texts)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=100).collect()
    assert all(r.n_words <= 100 and len(r.text.encode()) <= 100 * (packing.WORD_BYTES + 2) for r in got)
    assert Counter("".join("".join(r.text.split()) for r in got)) == Counter("".join("".join(t.split()) for t in texts))


CLASHING = ("target", "cut", "copies", "_words", "log_weight", "sample_key", "whole", "lean", "source_size", "closing")


def test_stages_keep_columns_of_any_name(spark, docs, labels):
    named = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING])
    for stage in (
        lambda d: resampling.keep_good_documents(d, labels),
        near_duplicates.drop_duplicates,
        repeats.remove_repeats,
        mixing.mix_documents,
    ):
        kept = stage(named)
        assert kept.columns == named.columns and kept.count() > 0
        for name in CLASHING:
            assert kept.filter(F.col(f"`{name}`") != F.concat(F.lit(name), F.col("doc_id"))).isEmpty()
    assert packing.pack_documents(named).count() == packing.pack_documents(docs).count()


def test_mix_prefers_long_texts_as_stated(spark):
    rng = random.Random(11)
    lengths = [(16, 3000), (64, 3000), (256, 1500)]
    made = [(i, "w " * n, "a", "s1", 1, "k", 1) for i, n in enumerate(n for n, count in lengths for _ in range(count))]
    made += [(-1 - i, _prose(rng, 200), "a", "s2", 1, "k", 1) for i in range(1500)]
    got = [r for r in mixing.mix_report(spark.createDataFrame(made, SCHEMA)).collect() if r.source == "s1"]
    size, target = got[0].source_size, got[0].target
    assert 0 < target < size and abs(sum(r.taken for r in got) - target) < 256
    spread = sum(count * n**1.5 for n, count in lengths)
    for n, count in lengths:
        share = sum(r.copies for r in got if r.size == n) / count
        assert abs(share - min(1, target / spread * n**0.5)) < 0.05


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect() if r.doc_id is not None}
    ordered = sorted((r[0], r[1] or "") for r in rows if r[0] is not None)
    for i, (doc_id, text) in enumerate(ordered):
        quarter, after = len(text) // 4, ordered[(i + 1) % len(ordered)][1]
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        if len(text.split()) >= 100 and len(set(text.split())) > 50:
            assert got[doc_id].near_edited > 0.5
    assert got[0].fingerprint == got[30].fingerprint


def test_fingerprints_show_a_short_passage_shared_by_long_texts(spark):
    rng = random.Random(3)
    shared = _prose(rng, 100)
    texts = [f"{_prose(rng, before)} {shared} {_prose(rng, 9900 - before)}" for before in (2000, 7000)]
    got = fingerprints.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    one, other = got.orderBy("doc_id").collect()
    assert 0 < one.near_next < 0.02 and one.near_next == other.near_next

    def places(fingerprint: str) -> dict[str, int]:
        return {fingerprint[i : i + 8]: int(fingerprint[i + 8 : i + 16], 16) for i in range(0, len(fingerprint), 16)}

    a, b = places(one.fingerprint), places(other.fingerprint)
    assert len(a) > 4000
    common = [h for h in a.keys() & b.keys() if b[h] - a[h] == 5000]
    assert len(common) > 30 and all(2000 <= a[h] <= 2095 for h in common)


def test_token_counts_match_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        merger = token_counts.PairMerger(json.load(file))
    rng = random.Random(3)
    texts = ["".join(rng.choices("aAbBzZ'sTtÉéΣσß İK½²٣५中한🙂_-…<|> \n　​", k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["a<|endoftext|>b <|startoftext|><|endoftext|", "It's", "x" * 3000]
    assert [merger.count_text(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    assert counted[0].n_tokens > 0 and counted[76].n_tokens == 0


def test_neighbours_of_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[200:900] = vectors[7]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [1.0] * 3)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in permutations.nearest_vectors(table, table.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        hits += len(set(best) & set(found))
    assert len(got) == 15 and hits >= 0.9 * 150


def test_licence_notices_are_named(docs):
    classifier = licenses.NoticeClassifier([_prose(random.Random(i), 12) for i in range(200)])
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            assert [f["family"] for f in classifier.find(f"Some words.\n{notice}\nMore.")] == [family]
    assert not any(classifier.find(text) for text in licenses.OTHER_MENTIONS)
    assert licenses.find_licenses(docs, classifier).filter("license is not null").count() == 0


# Licences that share most of their wording with another family, and texts that name a licence there is no notice for.
LOOKALIKES = {
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation": {"AGPL"},
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.": {"AGPL"},
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": {"CC-BY-ND"},
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": {"CC-BY-NC-ND"},
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": set(),
    "Licensed under the Eclipse Public License, v. 2.0.": {"EPL"},
    "Licensed under the European Union Public License, version 1.2.": {"EUPL"},
    "Licensed under the Open Public License, version 2.0.": set(),
    "SPDX-License-Identifier: ISC": {"ISC"},
    "SPDX-License-Identifier: Zlib": set(),
}


@pytest.mark.parametrize("text", LOOKALIKES)
def test_similar_licences_are_not_mixed_up(text):
    classifier = licenses.NoticeClassifier([_prose(random.Random(i), 12) for i in range(200)])
    assert {f["family"] for f in classifier.find(f"Some words.\n\n{text}\n\nMore.")} <= LOOKALIKES[text]


def test_licence_notices_are_found_in_a_corpus_full_of_them():
    notices = [(family, n) for family in licenses.NOTICES for n in licenses.NOTICES[family]]
    prose = [_prose(random.Random(i), 12) for i in range(200)]
    classifier = licenses.NoticeClassifier(prose + [n for _, n in notices] * 3)
    for family, notice in notices:
        for text in (notice, notice.replace('"', "\u201c")):
            assert [f["family"] for f in classifier.find(f"Some words.\n\n{text}\n\nMore.")] == [family]


BSD_HEADER = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
GPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""


def test_wrapped_licence_notices_are_found_whole():
    prose = [_prose(random.Random(i), 12) for i in range(200)]
    classifier = licenses.NoticeClassifier(prose)

    def found(text: str) -> list[tuple]:
        return [(f["paragraph"], f["family"]) for f in classifier.find(text)]

    assert found(BSD_HEADER) == [(1, "BSD")] and found(GPL_HEADER) == [(1, "GPL")]
    assert found(f"{prose[0]}{BSD_HEADER}{prose[1]}{GPL_HEADER}{prose[2]}") == [(1, "BSD"), (4, "GPL")]
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            for width in (25, 40, 72):
                wrapped = textwrap.fill(notice, width)
                assert [f for _, f in found(f"Some words.\n\n{wrapped}\n\nMore.")] == [family], (wrapped, found(wrapped))


def test_language_of_held_out_texts(spark, sf001):
    found = langid.document_languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.97 * found.count()


def test_quality_filter_parts_labelled_documents(spark, sf001):
    found = resampling.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert found.filter("kept = (quality = 1)").count() >= 0.97 * found.count()


def test_pipeline_on_odd_rows(spark, docs, labels):
    stage_docs = docs
    for name, stage in corpus_pipeline.STAGES[1:]:
        result = stage(spark, stage_docs, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        stage_docs = result
    assert stage_docs.count() > 0
    assert resampling.keep_good_documents(docs, labels).columns == docs.columns


def test_texts_without_letters_have_no_language():
    net = langid.ByteConvNet(["de", "en"])
    langs, scores = langid.identify_texts(net, ["² ½ 42 !", None, "", "é"])
    assert langs[:3] == ["und"] * 3 and scores[:3] == [0.0] * 3 and langs[3] in net.labels


def test_the_pipeline_packs_clean_distinct_text(spark, sf0001):
    sequences = corpus_pipeline.run(spark, sf0001).collect()
    documents = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    held = {p.doc_id for r in sequences for p in r.parts}
    assert held <= documents.keys() and len(held) > len(documents) / 3
    assert all(r.n_words == sum(p.n_words for p in r.parts) <= packing.SEQUENCE_WORDS for r in sequences)
    poor = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").filter("quality = 0").collect()}
    assert len(held & poor) < len(poor) / 4
    # Of texts that occur several times, one document at most is left.
    texts = [documents[d].text for d in held if len((documents[d].text or "").split()) >= 5]
    assert len(set(texts)) == len(texts)
