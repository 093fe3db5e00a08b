"""Merkle manifests against a tree built in plain Python.  All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from thesisflow.llm import merkle_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, found_text string, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def proofs(nodes):
    """The root over these nodes, and by node the digests before and after it on each level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = at // 8 * 8
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
            place[i] = at // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row.lang, []).append(row)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {}
    for lang in langs:
        trees[lang].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), leaf(r, r.found_text)))
        built[lang] = proofs([leaf(r, r.text) for r in trees[lang]])
    root, above = proofs([built[lang][0] for lang in langs])
    out = []
    for lang, over in zip(langs, above):
        subroot, paths = built[lang]
        for row, path in zip(trees[lang], paths):
            node = leaf(row, row.found_text)
            for before, after in path + over:
                node = sha(before + node + after)
            proof = sha("".join(b + a for b, a in path + over))
            out.append((row.doc_id, leaf(row, row.text), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 4700, "de": 513, "ß": 8, "": 65, None: 3},
                                   {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_a_tree_built_in_one_piece(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            text = None if i == 2 else "" if i == 4 else f"Größe {i}" * (i % 5 + 1)
            rows.append((None if i == 6 else len(rows), text, lang, None if i % 3 else "a", i or None,
                         text and (text.lower() if i % 4 == 0 else text), "x"))
    rows += [rows[-1]] * 2  # repeated rows are leaves too
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = merkle_manifest.verify_documents(docs, "found_text").collect()
    assert sorted(map(tuple, found), key=str) == expected(docs.collect())


def test_unchanged_rows_are_verified_and_an_empty_table_has_no_rows(spark):
    docs = spark.range(700).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("en").alias("lang"),
                                   F.lit("s").alias("source"), F.lit(9).alias("n_chars"))
    assert merkle_manifest.verify_documents(docs).agg(F.min("verified"), F.count("*")).first() == (True, 700)
    assert merkle_manifest.verify_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 511, 512])
def test_positions_follow_the_completion_order(leaves):
    height = merkle_manifest.tree_height(leaves)
    log = merkle_manifest.completion_order([str(i) for i in range(leaves)], height)
    level = [str(i) for i in range(leaves)]
    for k in range(height + 1):
        assert [log[merkle_manifest.position(k, i, leaves)] for i in range(len(level))] == level
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
