"""Corpus operators against brute-force versions, exact round trips and odd rows.  All texts are made up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from thesisflow.llm import (byte_pairs, fingerprints, jaccard_join, licences, quality, source_mix, tables, top_k_search,
                            toxicity, training_order, web_archive)
from thesisflow.session import run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with ids from 0; the last two columns clash with names that the operators use."""
    rows = [(i, t, "en", sources[i % len(sources)], None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentence(rng, words=40):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, short and very long texts, repeated rows, null ids and copies with small edits."""
    rng = random.Random(7)
    base = sentence(rng, 60)
    near = [base.replace(base.split()[i], "changed") for i in (3, 30)]
    texts = [None, "", "  \n\t", "one", "one", "One two", base, base.upper(), *near, sentence(rng), sentence(rng, 30_000)]
    docs = documents(spark, texts)
    return docs.union(docs.filter("doc_id = 6")).union(docs.filter("doc_id = 10").withColumn("doc_id", F.lit(None).cast("long")))


def shingle_components(rows, width, percent):
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    name = list(range(len(rows)))
    links = [sum(i != j and bool(a and b) and 100 * len(a & b) >= percent * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    ids = [min((r[0] for r, n in zip(rows, name) if n == own and r[0] is not None), default=None) for own in name]
    return sorted(((r[0], len(s), c, n) for r, s, c, n in zip(rows, sets, ids, links)), key=str)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, odd_docs, width, percent):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    found = jaccard_join.jaccard_join(odd_docs, width, percent).collect()
    assert sorted(map(tuple, found), key=str) == shingle_components(rows, width, percent)


def test_family_of_near_copies_is_joined_exactly(spark):
    rng = random.Random(1)
    base = sentence(rng, 80).split()
    texts = []
    for _ in range(150):
        words = list(base)
        for i in rng.sample(range(80), rng.randint(0, 4)):
            words[i] = f"w{rng.random()}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = jaccard_join.jaccard_join(docs, 4, 85).collect()
    assert sorted(map(tuple, found), key=str) == shingle_components(rows, 4, 85)
    # A text without changes may occur more than once; links between equal texts are not listed.
    different = docs.dropDuplicates(["text"])
    pairs = jaccard_join.similar_pairs(different, 4, 85).collect()
    links = shingle_components([tuple(r) for r in different.select("doc_id", "text").collect()], 4, 85)
    assert len(set(pairs)) == len(pairs) == sum(n for *_, n in links) / 2
    # More than it takes to hold the components together.
    assert len(pairs) > len(links) - len({component for _, _, component, _ in links})


def test_one_document_of_each_component_stays(spark, odd_docs):
    kept = jaccard_join.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 10, 11]


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(2)
    docs = documents(spark, [sentence(rng, rng.randint(1, 90)) for _ in range(900)] + [None, ""])
    found = source_mix.mix_sources(docs.drop("size")).toPandas()
    again = source_mix.mix_sources(docs.drop("size").repartition(7)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("target").agg(taken=("taken", "sum"), size=("source_size", "first")).reset_index()
    assert by_source.target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert (abs(by_source.taken - by_source.target) < 0.01 * by_source.target).all()
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == found.copies.sum()


def test_mix_reaches_targets_around_very_long_documents(spark):
    """Half of each source is sampled; one document of a source holds 40% of the words to sample."""
    rng = np.random.default_rng(5)
    sizes = rng.integers(50, 750, (24, 5000))
    sizes[:, 0] = sizes[:, 1:].sum(axis=1) // 4
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": np.arange(sizes.size), "size": sizes.ravel(),
                                               "source": np.repeat([f"s{i:02}" for i in range(24)], 5000)}))
    found = source_mix.mix_sources(docs, weights=(1,), share=0.5, preference=F.lit(1.0)).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken")).toPandas()
    assert len(found) == 24
    assert (found.taken <= found.target).all() and (found.taken > 0.999 * found.target).all()


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), (None, 1000, 1), ("B", 400, 1)],
                                  "source string, source_size long, n long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # In code point order: B (weight 5) and a (2) stop at twice their size; b (1) and null (5) share the rest.
    assert found["B"] == 800 and found["a"] == 20
    assert found[None] == 2000 and found["b"] == pytest.approx(3615 - 2820)


@pytest.fixture(scope="module")
def judged(spark):
    """Texts of which some hold an invented insult, and some are cut up by bars."""
    rng = random.Random(3)
    texts, rows = [], []
    for i in range(500):
        toxic, good = i % 4 == 0, i % 3 != 0
        words = sentence(rng, rng.randint(30, 120)).split()
        for at in rng.sample(range(len(words)), 3 if toxic else 0):
            words[at] = rng.choice(["zozzard", "Zozzards", "quibbler"])
        texts.append((" " if good else " | ").join(words))
        rows.append((i, int(good), int(toxic)))
    labels = spark.createDataFrame(rows + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    return documents(spark, texts + [None, "", "word " * 50_000]), labels


@pytest.mark.parametrize("scores, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_on_held_out_documents(spark, judged, scores, label):
    docs, labels = judged
    found = scores(docs, labels).toPandas()
    assert len(found) == 503 and found.score.between(0, 1).all()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.doc_id]).all()
    known = found[found.held_out].merge(labels.toPandas().dropna(), on="doc_id")
    assert (known.predicted == known[label]).mean() > 0.97
    assert scores(docs.limit(0), labels).count() == 0
    assert scores(docs.limit(5), labels.limit(0)).count() == 5


def test_network_gradients(spark):
    rng = np.random.default_rng(0)
    net = toxicity.ToxicityNetwork(np.sort(rng.integers(1, 1 << 60, 9).astype(np.uint64)), np.ones(9, np.float32))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rows, wanted = rng.integers(0, 10, (toxicity.WINDOW, 4, 3)), np.array([0, 1, 0, 1])

    def loss():
        p = net.forward(rows)[0]
        return -np.log(np.where(wanted == 1, p, 1 - p)).sum()

    score, cache = net.forward(rows)
    gradients = net.gradients(rows, score - wanted, cache)
    for name, values in net.p.items():
        at = tuple(rng.integers(0, n) for n in values.shape) if name != "vectors" else (int(rows[0, 0, 0]) or 1, 2)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        change = (up - loss()) / 2e-3
        values[at] += 1e-3
        assert change == pytest.approx(gradients[name][at], rel=0.02, abs=2e-3), name


def test_encoding_agrees_with_library_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = tables.tokenizer_file()
    coder = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(spark, path))
    rng = random.Random(4)
    parts = ["a", "b", "e", " ", "  ", "\n", " ", "　", "é", "1", "'s", "!", "\t", "<|endoftext|>", "漢", "ing", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "a" * 3000, "xyz" * 900, " " * 500, sentence(rng, 20_000)]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in byte_pairs.round_trip(docs, path).collect()}
    tokens = byte_pairs.encode_documents(docs, path)
    ids = {r.doc_id: r.ids for r in tokens.collect()}
    for i, text in enumerate(texts):
        wanted = coder.encode_ordinary(text or "")
        assert ids[i] == wanted and found[i].n_tokens == len(wanted)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, wanted)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    back = {r.doc_id: bytes(r.text).decode() for r in byte_pairs.decode_documents(tokens, path).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.round_trip(docs.limit(0), path).count() == 0


def test_training_order_is_a_permutation_that_reads_back(spark, odd_docs):
    assert sorted(training_order.permute(np.arange(1000), 1000, 3)) == list(range(1000))
    path = run_folder(spark, "training_order_test")
    docs = tables.stored(odd_docs.select("doc_id", F.col("text").alias("tokens"), "source"), "training_order_docs")
    placed = training_order.training_order(docs, path, sequence_bytes=64, shard_rows=100).toPandas()
    count = placed.slot.max() + 1
    assert set(placed.slot) == set(range(count))
    slots = {r.slot: bytes(r.tokens) for r in training_order.read_slots(spark, path, 150, 64, 100).collect()}
    assert sorted(slots) == list(range(150, count))
    slots = {r.slot: bytes(r.tokens) for r in training_order.read_slots(spark, path, 0, 64, 100).collect()}
    texts = {r.doc_id: (r.tokens or "").encode() for r in docs.collect()}
    sizes = placed.dropna().groupby("doc_id").n_bytes.sum()
    assert set(sizes.index) == {i for i, t in texts.items() if t and i is not None}
    for r in placed.dropna().itertuples():
        at = r.offset - r.slot % 100 * 65
        assert slots[r.slot][at:at + r.n_bytes] == texts[r.doc_id][r.start:r.start + r.n_bytes]
        if r.start + r.n_bytes == len(texts[r.doc_id]) and at + r.n_bytes < 64:
            assert slots[r.slot][at + r.n_bytes:at + r.n_bytes + 1] == training_order.SEPARATOR
    assert training_order.training_order(docs.limit(0), run_folder(spark, "training_order_test")).collect() == []


def test_toxicity_of_altered_insults(spark, judged):
    """Forms that no training text holds: another first letter, and a compound that ends in an insult."""
    docs, labels = judged
    rng = random.Random(9)
    clean = [sentence(rng, 30) for _ in range(20)]
    altered = [f"{text} {word} {sentence(rng, 8)}" for text in clean for word in ("bozzard", "hyperquibbler")]
    score = toxicity.toxicity_score(docs, labels)
    found = documents(spark, clean + altered).select("doc_id", score(F.col("text")).alias("s")).toPandas().set_index("doc_id").s
    assert (found[found.index < 20] < 0.3).all() and (found[found.index >= 20] >= 0.3).mean() > 0.9


def test_licence_notices(spark):
    rng = random.Random(5)
    notes = {1: ("Released under the MIT License.", "mit"), 4: ("All rights reserved.", "reserved"),
             6: ("Licensed under CC BY-NC 4.0.", "creative-commons")}
    texts = ["\n".join([sentence(rng, 9), notes.get(i, ("The license of the word is reserved for others.",))[0],
                        sentence(rng, 5)]) for i in range(60)] + [None, "", "\n\n"]
    found = licences.find_licences(documents(spark, texts)).filter("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, family) for i, (_, family) in notes.items()}


def test_wrapped_and_closing_licence_notices(spark):
    """Notices wrapped at a fixed width, behind comment signs and at the end of long texts."""
    rng = random.Random(6)
    wrapped = {
        "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
               "General Public License as published by\n# the Free Software Foundation, either version 3 of the License.",
        "lgpl": "This library is free software; you can redistribute it and/or modify it\nunder the terms of the GNU Lesser "
                "General Public License as published\nby the Free Software Foundation; either version 2.1 of the License.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
               "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "unlicense": "This is free and unencumbered software released into the public domain."}
    prose = ["\n".join(sentence(rng, 9).capitalize() + "." for _ in range(12)) for _ in range(80)]
    texts = [f"{text}\n{notice}" for text, notice in zip(prose, wrapped.values())] + prose[4:]
    found = licences.find_licences(documents(spark, texts)).filter("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 12, family) for i, family in enumerate(wrapped)}
    assert licences.find_licences(documents(spark, texts).limit(0)).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(700, 8)).repeat(2, axis=0)[:1200] * rng.integers(1, 4, (1200, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2100, [1.0, None] * 4), (2200, [float("nan")] * 8), (2300, [float("inf")] * 8), (2400, [1.0]),
             (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_search.top_k(table.select("vec_id", top_k_search.quantised(F.col("embedding")).alias("vector")),
                               F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(vectors * 1024).astype(np.int64)
    assert sorted(set(found.query_id)) == list(range(0, 1200, 100))
    for q in range(0, 1200, 100):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1200), -score)) if i != q][:10]
        own = found[found.query_id == q]
        assert own.vec_id.tolist() == best and own.score.tolist() == score[best].tolist()
        assert own["rank"].tolist() == list(range(1, 11))


def test_archives_read_back(spark):
    start = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n"
    long_page = "é" * 90_000 + start + "x" * 70_000
    same = "<p>same</p>" * 200
    pages = [(1, "http://a", same), (2, "http://b\r\nX: y", same), (3, None, same), (4, "", None), (5, "u", ""), (6, "u", "short"),
             (7, "u", "short"), (8, "u", long_page), (9, "u", start), (9, "u", start), (None, "u", "no id")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    found = web_archive.archive_round_trip(table.repartition(2)).toPandas()
    assert len(found) == len(pages) and found.intact.all()
    for i, _, html in pages:
        own = found[found.page_id.isna() if i is None else found.page_id == i].iloc[0]
        raw = (html or "").encode()
        assert own.payload_bytes == len(raw) and own.payload_digest == hashlib.sha1(raw).hexdigest()
        assert own.record_type == ("revisit" if i in (1, 2) else "response")
        assert own.refers_to == 3 if i in (1, 2) else pd.isna(own.refers_to)
    assert web_archive.archive_round_trip(table.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 7)
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 200)) + rng.choice("é漢🙂") for _ in range(60)] + [None, "", "ab", "long " * 40_000]
    found = fingerprints.edit_survival(documents(spark, texts)).toPandas().set_index("doc_id")
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert found.edited_sha256[i] == hashlib.sha256(edited.encode()).hexdigest()
        assert found.n_chars[i] == len(text)
    long = [i for i in range(1, 60) if min(len(texts[i]), len(texts[i - 1])) > 300]
    assert np.mean([found.near_edited[i] > found.near_next[i] for i in long]) > 0.95
    alone = fingerprints.edit_survival(documents(spark, ["alone in the table"])).first()
    assert alone.near_next == 1
    assert fingerprints.edit_survival(documents(spark, ["x"]).limit(0)).count() == 0


def test_runs_of_documents_with_outlying_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 10)
    ids = [*range(500), 10**12, -10**15]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids] + [(None, "no id")], "doc_id long, text string")
    runs = fingerprints._with_next(docs).groupBy("run").count().toPandas()["count"]
    assert len(runs) > 40 and runs.max() <= 30
    found = {r.doc_id: r.edited_sha256 for r in fingerprints.edit_survival(docs).collect()}
    follows = dict(zip(sorted(ids, reverse=True), [*sorted(ids, reverse=True)[1:], None]))
    for i, after in follows.items():
        own, other = f"text {i}", "no id" if after is None else f"text {after}"
        cut = len(own) // 3
        assert found[i] == hashlib.sha256((own[:len(own) - cut] + other[:cut]).encode()).hexdigest()


def test_pipeline_drops_and_encodes(spark, judged, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs, labels = judged
    folder = str(tmp_path)
    docs.drop("size", "score").write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    bad = {r.doc_id for r in labels.filter("toxic = 1 or quality = 0").collect()}
    assert len(ids & bad) <= 2 and len(ids) > 80


def test_texts_without_candidates_are_not_shuffled(spark, capsys):
    docs = spark.createDataFrame([(n, f"a b c {n} d e f") for n in range(4)], "doc_id long, text string")
    members = docs.filter("doc_id < 2").select(F.xxhash64("text").alias("text_key"), F.col("doc_id").alias("class"), F.lit(1).cast(
        "long").alias("copies"), F.lit(0).cast("long").alias("group"), F.lit(0).alias("block"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocks = jaccard_join._blocks(docs, members, 2)
        capsys.readouterr()
        blocks.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert [sorted(m["class"] for m in r.members) for r in blocks.collect()] == [[0, 1]]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_word_pairs_are_made_of_sampled_paragraphs_only(spark, capsys):
    docs = spark.createDataFrame([(n, f"ordinary words of text {n}") for n in range(4)], "doc_id long, text string")
    sample = licences.ordinary_paragraphs(docs, 4)
    assert sample.count() == 4
    capsys.readouterr()
    sample.explain(extended=True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    compared = [line for line in optimized.splitlines() if "Filter" in line and "array_intersect" in line]
    assert compared and not any("zip_with" in line for line in compared)
