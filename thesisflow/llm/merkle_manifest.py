"""Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

The rows of a language are the leaves of a tree, in the order of their ids, and the trees' roots are the leaves of one
more tree.  Eight consecutive nodes, or what is left of them, become the digest of their joined digests.

Builders each take an aligned block of ``BLOCK`` consecutive leaves and append its nodes to a log in the order in which
they are complete (postorder).  The place of any node in that order follows from the sizes of the subtrees before it,
so the siblings that a proof needs are read by position and no tree is ever walked or held as a whole.  The blocks'
roots are the leaves of the next tier, until a tree fits in one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from thesisflow.llm.tables import stored

ARITY = 8
LEVELS = 3
BLOCK = ARITY ** LEVELS
PATH = "array<struct<before:string,after:string>>"
SAME_TREE = "a.tree <=> b.tree"


def leaf_digest(text: str = "text") -> Column:
    """Digest of a row of documents: every field with its length, so that no two rows read alike; ``-`` is null."""
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars", text)]
    return F.sha2(F.concat(*[F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f))
                             for f in fields]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def completion_order(leaves: list[str], height: int) -> list[str]:
    """The digests of a tree of ``height`` levels over these leaves, each as soon as its subtree is complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        runs[level].append(node)
        if level < height and len(runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, digest("".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Place in the completion order of the ``index``-th node of a level, in a tree of so many leaves.

    A node follows its last leaf and the levels between; before that leaf stand all earlier leaves and every subtree
    that ended with one of them.
    """
    last = min((index + 1) * ARITY ** level, leaves) - 1
    place, size = last + level, ARITY
    while size <= last:
        place += last // size
        size *= ARITY
    return place


def siblings(log: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """By level and node: the joined digests of its run that stand before it and after it."""
    found = []
    for level in range(height):
        nodes = [log[position(level, i, leaves)] for i in range(-(-leaves // ARITY ** level))]
        found.append([("".join(nodes[i - i % ARITY:i]), "".join(nodes[i + 1:i - i % ARITY + ARITY]))
                      for i in range(len(nodes))])
    return found


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node leads to, given the digests around it on each level."""
    for before, after in path:
        node = digest(before + node + after)
    return node


def _nodes(log: bytes) -> list[str]:
    text = log.hex()
    return [text[i:i + 64] for i in range(0, len(text), 64)]


def _height(count: int) -> int:
    return LEVELS if count > BLOCK else tree_height(count)


def _replaced(batch: pa.RecordBatch, drop: tuple[str, ...], **columns: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c not in drop]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns.values()], [*kept, *columns])


def _write_segments(leaves: DataFrame) -> DataFrame:
    """The log of each block of ``leaves (tree, index, count, digest, item)``; the items stay beside it."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [bytes.fromhex("".join(completion_order(d.as_py(), _height(n.as_py()))))
                    for d, n in zip(batch.column("digests"), batch.column("count"))]
            yield _replaced(batch, ("digests",), log=pa.array(logs, pa.binary()))

    blocks = (leaves.groupBy("tree", F.expr(f"index div {BLOCK}").alias("block"), "count")
              .agg(F.sort_array(F.collect_list(F.struct("index", "digest", "item"))).alias("leaves"))
              .select("tree", "block", "count", F.col("leaves.item").alias("items"),
                      F.col("leaves.digest").alias("digests")))
    schema = StructType([f for f in blocks.schema if f.name != "digests"]).add("log", BinaryType())
    return stored(blocks.mapInArrow(build, schema), "merkle_log")


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's index in its tree and the tree's number of leaves; the sorting of a tree is shared by tasks."""
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "merkle_leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", F.sum("n").over(tree).alias("count"),
                     (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (rows.alias("a").join(parts.alias("b"), F.expr(f"{SAME_TREE} and a.part = b.part"))
            .select("a.tree", (F.col("at") + F.col("shift")).alias("index"), "count", "digest", "item"))


def _write_log(leaves: DataFrame) -> list[DataFrame]:
    """The log of all trees, one stored table for each tier of blocks."""
    tiers = [_write_segments(leaves)]
    most = tiers[0].agg(F.max("count")).first()[0] or 0
    while most > BLOCK:
        roots = tiers[-1].filter(F.col("count") > BLOCK).select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("count") / BLOCK).alias("count"),
            _top_digest().alias("digest"), F.struct(F.col("block")).alias("item"))
        tiers.append(_write_segments(roots))
        most = -(-most // BLOCK)
    return tiers


def _top_digest() -> Column:
    return F.lower(F.hex(F.substring("log", -32, 32)))


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """The root of each tree: tree, digest."""
    return reduce(DataFrame.union, [t.filter(F.col("count") <= BLOCK).select("tree", _top_digest().alias("digest"))
                                    for t in tiers])


def _below(tier: DataFrame, trees: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """Each segment with the path from its top to the root: from its tree's row, or from the tier above."""
    a = tier.alias("a")
    done = a.filter(F.col("count") <= BLOCK).join(trees.alias("b"), F.expr(SAME_TREE)).select("a.*", "b.path")
    if blocks is None:
        return done
    return done.union(a.filter(F.col("count") > BLOCK).join(blocks.alias("b"), F.expr(f"{SAME_TREE} and a.block = b.item.block"))
                      .select("a.*", "b.path"))


def _paths(segments: DataFrame) -> DataFrame:
    """The path to the root of every leaf of these segments: tree, item, path."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for log, items, count, above in zip(*(batch.column(c) for c in ("log", "items", "count", "path"))):
                height = _height(count.as_py())
                levels = siblings(_nodes(log.as_py()), len(items), height)
                above = [(p["before"], p["after"]) for p in above.as_py()]
                out.append([[dict(zip(("before", "after"), p)) for p in
                             [levels[k][i // ARITY ** k] for k in range(height)] + above] for i in range(len(items))])
            path = pa.struct([("before", pa.string()), ("after", pa.string())])
            yield _replaced(batch, ("log", "path"), paths=pa.array(out, pa.list_(pa.list_(path))))

    schema = StructType([f for f in segments.schema if f.name not in ("log", "path")]).add(
        "paths", ArrayType(segments.schema["path"].dataType))
    return (segments.mapInArrow(extend, schema).select("tree", F.explode(F.arrays_zip("items", "paths")).alias("z"))
            .select("tree", F.col("z.items").alias("item"), F.col("z.paths").alias("path")))


def _all_paths(tiers: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The segments of the lowest tier with the path from each one's top to the root."""
    blocks = None
    for tier in reversed(tiers[1:]):
        blocks = stored(_paths(_below(tier, trees, blocks)), "merkle_paths")
    return _below(tiers[0], trees, blocks)


def _check(segments: DataFrame) -> DataFrame:
    """Per row: the digest of its proof, and the root that the row as found leads to."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"leaf": [], "proof_sha256": [], "folded_root": []}
            for log, found, count, above in zip(*(batch.column(c) for c in ("log", "found", "count", "path"))):
                found, height = found.as_py(), _height(count.as_py())
                nodes = _nodes(log.as_py())
                levels = siblings(nodes, len(found), height)
                above = [(p["before"], p["after"]) for p in above.as_py()]
                rest = ["".join(b + a for b, a in above)]
                for level in reversed(range(1, height)):  # what the proofs of a whole run have in common
                    rest = [b + a + rest[i // ARITY] for i, (b, a) in enumerate(levels[level])]
                roots: dict[tuple[int, str], str] = {}
                proofs, folded = [], []
                for i, leaf in enumerate(found):
                    path = levels[0][i:i + 1] if height else []
                    run = i // ARITY
                    proofs.append(digest("".join(b + a for b, a in path) + rest[run]))
                    node = fold(leaf, path)
                    if (run, node) not in roots:
                        roots[run, node] = fold(node, [levels[k][i // ARITY ** k] for k in range(1, height)] + above)
                    folded.append(roots[run, node])
                out["leaf"].append([nodes[position(0, i, len(found))] for i in range(len(found))])
                out["proof_sha256"].append(proofs)
                out["folded_root"].append(folded)
            yield _replaced(batch, ("log", "path", "found", "count"),
                            **{c: pa.array(v, pa.list_(pa.string())) for c, v in out.items()})

    rows = segments.select("tree", F.col("items.doc_id").alias("doc_id"), F.col("items.found").alias("found"), "count",
                           "log", "path")
    schema = StructType([rows.schema["tree"], rows.schema["doc_id"]])
    names = ["leaf", "proof_sha256", "folded_root"]
    for name in names:
        schema.add(name, ArrayType(StringType()))
    return (rows.mapInArrow(check, schema).select("tree", F.explode(F.arrays_zip("doc_id", *names)).alias("z"))
            .select("tree", "z.*"))


def verify_documents(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Write the manifest of ``docs`` and check every row, with the text now found in column ``found_text``, against it.

    ``docs`` needs doc_id, source, lang, n_chars and text; null is a value of its own in each, and other columns are
    ignored.  Repeated rows are leaves of their own, side by side.  An empty table gives an empty result.

    Returns one row per input row: doc_id, leaf, subroot (its language's), root, proof_sha256 (digest of the siblings
    on the way to the root, joined from the leaf upwards), folded_root (what the found row and its siblings lead to) and
    verified (whether that is the root).
    """
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                         leaf_digest().alias("digest"),
                         (F.lit(None).cast("string") if found_text == "text" else leaf_digest(found_text)).alias("found"))
    leaves = leaves.select("tree", "digest", F.struct("doc_id", F.coalesce("found", "digest").alias("found")).alias("item"))
    tiers = _write_log(_numbered(stored(leaves, "merkle_digests"), "item.doc_id", "digest", "item.found"))

    subroots = _roots(tiers)
    forest = _write_log(_numbered(subroots.select(F.lit(0).alias("tree"), "digest", F.struct(
        F.col("tree").alias("lang"), F.col("digest").alias("subroot")).alias("item")), "item.lang"))
    root = _roots(forest).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    trees = stored(_paths(_all_paths(forest, root)).join(root.select("tree", "root"), "tree").select(
        F.col("item.lang").alias("tree"), "item.subroot", "root", "path"), "merkle_trees")

    checked = _check(_all_paths(tiers, trees.select("tree", "path")))
    return (checked.alias("a").join(trees.drop("path").alias("b"), F.expr(SAME_TREE))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
