"""Grouped prefix join: link documents whose word-shingle sets are similar.

1. Every document's set of shingles is hashed.  Equal sets are one class from here on, so copies cost one row.
2. Shingles are ordered from rare to common.  Two sets that reach the threshold share ``SHARED`` of the first
   ``n - ceil(threshold * n) + SHARED`` shingles of each (the prefix), so only those are joined.
3. Classes whose prefixes largely agree form one group.  The prefix join runs between groups: a family of
   thousands of near copies meets another group once, not once per member and shingle.
4. Each surviving pair of groups is expanded in bounded blocks of members, and the whole sets are intersected.

For components, only links that join two classes not yet connected leave a block pair, and with them each class's
number of links, so output grows with the classes, never with the square of a family.  ``similar_pairs`` gives every
link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.components import components
from thesisflow.llm.tables import stored
from thesisflow.llm.textops import Words, mix, shingles, text_groups

# Counters of the shingle frequencies (4 MB, whatever the corpus): rare shingles share a counter, which only
# changes the order among them, and any order gives the same links.
COUNTERS = 1 << 20
SLICE = 1 << 14
# Members of a block hold about this many shingles together (8 bytes each).
BLOCK_SHINGLES = 1 << 17
# And so many at most, as the comparison of two blocks has a counter for each pair of their members.
BLOCK_MEMBERS = 1 << 11
# Shingles that two prefixes must have in common.  More make the prefixes longer and chance meetings rarer.
SHARED = 3
# A class joins the group of the class it shares this part of its prefix with.
GROUP_SHARE = 0.3


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_groups(column):
        words = Words(data, offsets)
        found, bounds = shingles(words.hashes(), words.bounds, width)
        yield first, found, bounds


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in the whole corpus, in ``COUNTERS`` hashed counters."""

    def count(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, found, _ in shingle_sets(batch.column(0), width):
                total += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        parts = total.reshape(-1, SLICE)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(np.arange(len(parts)), pa.int32()),
            "counts": pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary())})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE, dtype=np.int64)
        for batch in batches:
            for raw in batch.column("counts"):
                total += np.frombuffer(raw.as_py(), dtype="<u4")
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()),
                                          "counts": pa.array([total.astype("<i8").tobytes()], pa.binary())})

    rows = (docs.select("text").mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add, "part int, counts binary").collect())
    out = np.zeros(COUNTERS, dtype=np.int64)
    for row in rows:
        out[row.part * SLICE:(row.part + 1) * SLICE] = np.frombuffer(row.counts, dtype="<i8")
    return out


def set_class(own: np.ndarray) -> int:
    """Fingerprint of a set of distinct shingles; equal sets have equal ones."""
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))]))[0].view(np.int64))


def _prefix_length(n: int, percent: int) -> int:
    return min(n, n - -(-percent * n // 100) + SHARED)


def _sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size of its set, the set's fingerprint and its prefix."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def sketch(batches):
        for batch in batches:
            sizes, classes, prefixes = [], [], []
            for _, found, bounds in shingle_sets(batch.column("text"), width):
                for i in range(len(bounds) - 1):
                    own = np.unique(found[bounds[i]:bounds[i + 1]])
                    n = len(own)
                    sizes.append(n)
                    if not n:
                        classes.append(None)
                        prefixes.append(None)
                        continue
                    classes.append(set_class(own))
                    rank = counts.value[(own >> np.uint64(44)).astype(np.int64)]
                    k = _prefix_length(n, percent)
                    prefixes.append(own[np.argsort(rank, kind="stable")[:k]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(classes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "class", "prefix"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, class long, prefix array<long>"))


def _groups(postings: DataFrame, sizes: DataFrame, share: float) -> DataFrame:
    """The group of each class: the least class that it shares this part of its prefix with, else itself."""
    centre = postings.groupBy("token").agg(F.min("class").alias("centre"))
    votes = (postings.join(centre, "token").groupBy("class", "centre")
             .agg(F.count("*").alias("shared")))
    best = votes.groupBy("class").agg(F.max(F.struct("shared", (-F.col("centre")).alias("order"), "centre")).alias("v"))
    return best.join(sizes, "class").select(
        "class", "n", "copies", "text_key", F.when(F.col("v.shared") >= share * F.col("k"), F.col("v.centre"))
        .otherwise(F.col("class")).alias("group"))


def _blocks(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The whole sets of the stored ``members``, gathered in blocks of bounded size.

    Few texts have a candidate as a rule.  The short rows go to the texts then, so that the others stay where they are.
    """

    def sets(batches):
        for batch in batches:
            out = []
            for _, found, bounds in shingle_sets(batch.column("text"), width):
                out += [np.unique(found[bounds[i]:bounds[i + 1]]).tobytes() for i in range(len(bounds) - 1)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("class", "copies", "group", "block")), pa.array(out, pa.binary())],
                ["class", "copies", "group", "block", "set"])

    one_text = members.select("text_key", "class", "copies", "group", "block")
    found = (docs.select(F.xxhash64("text").alias("text_key"), "text").join(tables.small_side(one_text), "text_key")
             .select("class", "copies", "group", "block", "text").dropDuplicates(["class"])
             .mapInArrow(sets, "class long, copies long, group long, block int, set binary"))
    return found.groupBy("group", "block").agg(F.collect_list(F.struct("class", "copies", "set")).alias("members"))


def _forest(same: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those of the links (rows[i], cols[i]) that connect what was apart; ``same`` is the union-find table."""

    def root(x: int) -> int:
        while same[x] != x:
            same[x] = same[same[x]]
            x = same[x]
        return x

    for a, b in zip(rows.tolist(), cols.tolist()):
        x, y = root(a), root(b)
        if x != y:
            same[max(x, y)] = min(x, y)
            yield a, b


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the sets with ``100 * intersection >= percent * union``."""
    tokens = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    _, column, times = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    shares = np.zeros((len(left), len(right)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(left) + len(right), width), dtype=np.float32)
        part[owner[i:j], column[i:j] - low] = 1
        shares += part[:len(left)] @ part[len(left):].T
    both = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    shares = shares.astype(np.int64)
    return np.nonzero(100 * shares >= percent * (both - shares))


def _verify(pairs: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """Links ``(a, b)`` of the block pairs: all of them (``every``), or those that connect what was apart.

    The latter come with rows ``(a, null, linked)``: the documents of other classes that those of class a link with.
    """

    def verify(batches):
        for batch in batches:
            a, b, n = [], [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = left.values, right.values
                ids, copies = ([x.field(c).to_numpy(zero_copy_only=False) for x in (left, right)]
                               for c in ("class", "copies"))
                sets = [[np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in x.field("set")] for x in (left, right)]
                rows, cols = linked(*sets, percent)
                # A block that meets itself shows each link from both sides, and each class with itself.
                itself = bool(np.isin(ids[0][:1], ids[1]).any())
                other = ids[0][rows] < ids[1][cols] if itself else np.ones(len(rows), dtype=bool)
                rows, cols = rows[other], cols[other]
                both, index = np.unique(np.concatenate(ids), return_inverse=True)
                x, y = index[rows], index[len(ids[0]) + cols]
                if every:
                    a += both[x].tolist()
                    b += both[y].tolist()
                    n += [None] * len(x)
                    continue
                for i, j in _forest(np.arange(len(both)), x, y):
                    a.append(int(both[i]))
                    b.append(int(both[j]))
                    n.append(None)
                times = np.zeros(len(both), dtype=np.int64)
                times[index] = np.concatenate(copies)
                total = np.zeros(len(both), dtype=np.int64)
                np.add.at(total, x, times[y])
                np.add.at(total, y, times[x])
                met = np.flatnonzero(total)
                a += both[met].tolist()
                b += [None] * len(met)
                n += total[met].tolist()
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                                              "linked": pa.array(n, pa.int64())})

    return pairs.mapInArrow(verify, "a long, b long, linked long")


def candidate_pairs(docs: DataFrame, rows: DataFrame, width: int, percent: int, shared_tokens: int = SHARED,
                    group_share: float = GROUP_SHARE) -> tuple[DataFrame, DataFrame]:
    """The classes of equal sets, and the pairs of blocks that may hold links.

    ``rows`` is a stored sketch of every document: doc_id, text_key, n_shingles, class and prefix, of which linked
    sets have ``shared_tokens`` tokens in common.
    """
    filled = rows.filter("class is not null")
    classes = (filled.groupBy("class")
               .agg(F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"),
                    F.first("n_shingles").alias("n"), F.count("*").alias("copies"), F.max(F.size("prefix")).alias("k")))
    postings = filled.dropDuplicates(["class"]).select("class", F.explode("prefix").alias("token"))
    # Most shingles of a prefix occur in no other one.
    shared = postings.groupBy("token").agg(F.count("*").alias("sets")).filter("sets > 1").select("token")
    postings = stored(postings.join(shared, "token"), "jaccard_postings")

    groups = stored(_groups(postings, classes, group_share), "jaccard_groups")
    sizes = groups.groupBy("group").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS)).cast("int").alias("blocks"),
        F.count("*").alias("members"))
    held = postings.join(groups.select("class", "group", "n"), "class").groupBy("token", "group").agg(
        F.min("n").alias("least"), F.max("n").alias("most"))
    left, right = (held.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "least", "most")])
                   for side in ("a", "b"))
    meet = (left.join(right, "token")
            .filter("group_a < group_b")
            .filter(f"100 * most_a >= {percent} * least_b and 100 * most_b >= {percent} * least_a")
            .groupBy("group_a", "group_b")
            .agg(F.count("*").alias("common"), F.min(F.least("least_a", "least_b")).alias("least"))
            .filter(F.col("common") >= F.least(F.lit(shared_tokens), F.ceil(F.col("least") * percent / 100)))
            .select("group_a", "group_b")
            .union(sizes.filter("members > 1").select("group", F.col("group"))))
    meet = stored(meet, "jaccard_pairs")

    wanted = meet.select(F.col("group_a").alias("group")).union(meet.select("group_b")).distinct()
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("block")
    members = stored(groups.join(sizes.join(wanted, "group"), "group")
                     .select("text_key", "class", "copies", "group", block), "jaccard_members")
    blocks = stored(_blocks(docs, members, width), "jaccard_blocks")
    side = {s: blocks.select(F.col("group").alias(f"group_{s}"), F.col("block").alias(f"block_{s}"),
                             F.col("members").alias(m)) for s, m in (("a", "left"), ("b", "right"))}
    pairs = (meet.join(side["a"], "group_a").join(side["b"], "group_b")
             .filter("group_a <> group_b or block_a <= block_b"))
    return classes, pairs.select("left", "right")


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component (null without shingles), component_id, n_links."""
    rows = stored(_sketch(docs, width, percent), "jaccard_rows")
    return name_components(rows, *candidate_pairs(docs, rows, width, percent), percent)


def name_components(rows: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Verify the pairs of blocks on whole sets, join what is linked and name each document's component."""
    links = stored(_verify(pairs, percent), "jaccard_links")
    found = components(links.filter("b is not null"))
    linked_with = links.filter("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("linked").alias("linked"))

    named = classes.join(found, F.col("class") == F.col("node"), "left").join(linked_with, "class", "left").select(
        "class", "least_id", F.coalesce("component", "class").alias("component"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    label = stored(named.join(names, "component").select("class", "component", "component_id", "n_links"),
                   "jaccard_components")
    return (rows.drop("prefix").join(label, "class", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
            .select("doc_id", "text_key", "n_shingles", "component", "component_id", "n_links"))


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under the links ``100 * |A & B| >= percent * |A | B|``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of anything but ASCII white
    space, with A-Z in lower case.  A text of fewer than ``width`` words has its whole word sequence as its one
    shingle.  Null, empty and blank texts have no shingle and link with nothing.  Repeated rows stay separate rows of
    one component; a row without ``doc_id`` takes part, and its component is named by the others (null if it has
    none).  An empty table gives an empty result.

    Returns one row per input row: doc_id, n_shingles, component_id (the least doc_id it is linked to, over any
    number of links, itself included), n_links (other rows it is directly linked with).  Sets are compared by 64-bit
    shingle hashes.
    """
    return _components(docs, width, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def similar_pairs(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every link of ``jaccard_join`` between different shingle sets, once: doc_id, other_id.

    Documents with equal sets stand as one, under their least doc_id (null if none has one).  A family of m different
    near copies has up to m * (m - 1) / 2 links.
    """
    rows = stored(_sketch(docs, width, percent), "jaccard_rows")
    classes, pairs = candidate_pairs(docs, rows, width, percent)
    a, b = (classes.select(F.col("class").alias(c), F.col("least_id").alias(f"id_{c}")) for c in ("a", "b"))
    return (_verify(pairs, percent, every=True).join(a, "a").join(b, "b")
            .select(F.least("id_a", "id_b").alias("doc_id"),
                    F.when(F.col("id_a").isNotNull() & F.col("id_b").isNotNull(), F.greatest("id_a", "id_b")).alias("other_id")))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: the one with the least doc_id, and once if its row repeats.

    Documents without words are linked with nothing and all stay.
    """
    key = ["doc_id", "text_key"]
    found = stored(_components(docs, width, percent).filter("component is not null")
                   .groupBy("component", *key).agg(F.count("*").alias("times")), "jaccard_documents")
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), *key)).alias("first"))
    first = first.select("component", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"))
    same = "a.component = b.component and a.doc_id <=> b.doc_id and a.text_key = b.text_key"
    gone = found.alias("a").join(first.alias("b"), F.expr(same), "left_anti").select(*key)
    again = found.filter("times > 1").select(*key)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_key"))
    match = "d.doc_id <=> g.doc_id and d.text_key = g.text_key"
    kept = rows.alias("d").join(gone.alias("g"), F.expr(match), "left_anti")
    once = kept.alias("d").join(again.alias("g"), F.expr(match), "left_anti")
    twice = kept.alias("d").join(again.alias("g"), F.expr(match), "left_semi").dropDuplicates(key)
    return once.union(twice).select("row.*")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by shingles of four words and a similarity of 0.85."""
    found = jaccard_join(tables.documents(spark, tables_dir), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
