"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words from its weight.  A document first gets the whole copies that are certain
(``floor(target / source size)``).  The rest of the target is a fixed-size sample with unequal chances: every document
draws a random number u, and the documents with the least ``odds(u) / inclusion odds`` are taken until the words are
reached (Pareto order sampling).

The cut is found from a histogram of ranks per source, so no source is ever sorted in one task.  Only the few
documents around the cut are looked at one by one.  A document longer than the words still open is skipped; those after
it that fit have a histogram and a cut of their own, until the target is reached or no document fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.tables import small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents in a cell of the rank histogram, and the most cells of one source.
CELL_ROWS = 32
MOST_CELLS = 1 << 20
# Documents after a cut that are looked at one by one before the next cut is sought.
NEAR_ROWS = 200


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Target words of each source ``(source, source_size, n)``.

    Weights are dealt in code point order of the names (null last) and repeat.  Targets share ``share`` times all
    words by weight; none exceeds ``most_copies`` times its source, and the excess is shared anew by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    level = (F.lit(share) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * most_copies)
            .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
            # Words per unit of weight if all sources with a lower limit stop at it.
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.when(F.col("limit_per_weight") <= F.col("level"), F.col("most").cast("double"))
                        .otherwise(F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double"))))
            .select("source", "source_size", "n", "target"))


def _ranked(sized: DataFrame, preference: Column, seed: int) -> DataFrame:
    """Add ``key``, the document's random draw, and ``rank`` in (0, 1), rising with odds(u) / inclusion odds."""
    u = (F.shiftrightunsigned("key", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return (sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "source", "size"))
            .withColumn("rank", u / (u + (1 - u) * preference)))


def _with_cells(ranked: DataFrame, per_source: DataFrame) -> DataFrame:
    joined = ranked.alias("d").join(small_side(per_source).alias("s"), F.expr("d.source <=> s.source"))
    return joined.select("d.*", *[F.col(f"s.{c}") for c in per_source.columns if c != "source"]).withColumn(
        "cell", F.floor(F.col("rank") * F.col("cells")))


def _cuts(rows: DataFrame) -> DataFrame:
    """Where the documents ``rows``, taken by rank, exceed the open words of their source.

    ``cut`` is the cell in which that happens, ``rest`` what is open before it, and the cells to ``last`` hold the
    documents to look at one by one.  If all fit, these three are null.  A source without rows has no cut.
    """
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = (rows.groupBy("source", "cell")
             .agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("open").alias("open"))
             .withColumn("words_upto", F.sum("words").over(upto)).withColumn("rows_upto", F.sum("rows").over(upto)))
    past = F.col("words_upto") > F.col("open")
    first = cells.groupBy("source").agg(
        F.min(F.when(past, F.struct("cell", (F.col("open") - F.col("words_upto") + F.col("words")).alias("rest"),
                                    "rows_upto"))).alias("cut"))
    near = F.expr(f"c.cell = f.cut.cell or c.cell > f.cut.cell and c.rows_upto <= f.cut.rows_upto + {NEAR_ROWS}")
    return (cells.alias("c").join(first.alias("f"), F.expr("c.source <=> f.source"))
            .groupBy("c.source").agg(F.first("f.cut.cell").alias("cut"), F.first("f.cut.rest").alias("rest"),
                                     F.max(F.when(near, F.col("c.cell"))).alias("last")))


def _picked(rows: DataFrame) -> DataFrame:
    """Take the documents from ``cut`` to ``last`` by rank if they fit: their keys, and the words then still open."""
    near = (rows.filter("cell between cut and last")
            .groupBy("source", "key").agg(F.min("rank").alias("rank"), F.sum("size").alias("size"),
                                          F.first("rest").alias("rest"))
            .groupBy("source").agg(F.array_sort(F.collect_list(F.struct("rank", "key", "size"))).alias("near"),
                                   F.first("rest").alias("rest")))
    start = F.struct(F.col("rest").cast("double").alias("open"), F.array().cast("array<long>").alias("keys"))
    taken = F.aggregate("near", start, lambda acc, x: F.when(
        x["size"] <= acc["open"], F.struct((acc["open"] - x["size"]).alias("open"),
                                           F.concat(acc["keys"], F.array(x["key"])).alias("keys"))).otherwise(acc))
    return near.select("source", taken.alias("taken")).select("source", "taken.open", "taken.keys")


def mix_plan(sized: DataFrame, weights: tuple[float, ...], share: float, most_copies: int,
             preference: Column, seed: int) -> DataFrame:
    """What each source gives: its target, the certain copies, and which documents get one copy more.

    Those are the documents of the cell ranges ``spans`` that are no longer than the range's ``most``, and the keys in
    ``picked``.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ratio = F.col("target") / F.col("source_size")
    plan = stored(
        source_targets(sizes, weights, share, most_copies)
        # An empty source has nothing to sample: its documents stay as they are.
        .withColumn("certain", F.when(F.col("source_size") == 0, 1).otherwise(F.floor(ratio + F.lit(1e-12))).cast("int"))
        .withColumn("open", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size")))
        .withColumn("cells", F.least(F.lit(MOST_CELLS), F.ceil(F.col("n") / CELL_ROWS)).cast("long"))
        .select("source", "source_size", "target", "certain", "cells", "open", F.lit(0).cast("long").alias("next"),
                F.array().cast("array<struct<low:long,high:long,most:double>>").alias("spans"),
                F.array().cast("array<long>").alias("picked")), "mix_targets")

    ranked = _ranked(sized, preference, seed)
    fits = "size > 0 and size <= open and cell >= next"
    # Each round starts behind the documents already looked at, with those that fit into what they left open.
    while True:
        unfinished = plan.filter("open >= 1 and next < cells").select("source", "cells", "open", "next")
        cuts = stored(_cuts(_with_cells(ranked, unfinished).filter(fits)), "mix_cuts")
        if cuts.isEmpty():
            return plan
        around = unfinished.alias("u").join(cuts.filter("cut is not null").alias("c"), F.expr("u.source <=> c.source"))
        picked = _picked(_with_cells(ranked, around.select("u.*", "cut", "rest", "last")).filter(fits))
        span = F.struct(F.col("t.next").alias("low"), F.coalesce("c.cut", "t.cells").alias("high"),
                        F.col("t.open").alias("most"))
        met = F.col("c.found").isNotNull()
        plan = stored(
            plan.alias("t").join(cuts.withColumn("found", F.lit(True)).alias("c"), F.expr("t.source <=> c.source"), "left")
            .join(picked.alias("p"), F.expr("t.source <=> p.source"), "left")
            .select("t.source", "source_size", "target", "certain", "cells",
                    F.coalesce("p.open", "t.open").alias("open"),
                    # A source without a cut has no more documents that fit.
                    F.coalesce(F.col("c.last") + 1, "t.cells").alias("next"),
                    F.when(met, F.concat("spans", F.array(span))).otherwise(F.col("spans")).alias("spans"),
                    F.when(F.col("p.keys").isNull(), F.col("picked")).otherwise(F.concat("picked", "p.keys"))
                    .alias("picked")), "mix_plan")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_copies: int = 2,
                preference: Column | None = None, seed: int = 20) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and either ``text`` or a long ``size`` (words).  ``preference`` multiplies a
    document's inclusion odds and may use ``size``; by default it rises with the logarithm of the size, as long texts
    carry long contexts.  The same rows always give the same mix.

    Null texts have size 0, a null source is a source of its own, and rows that repeat get equal copies.  An empty
    table gives an empty result.  Returns doc_id, size, source_size, target, copies, taken (words).
    """
    sized = docs if "size" in docs.columns else docs.withColumn("size", word_count(F.col("text")))
    sized = sized.select("doc_id", "source", "size")
    return _copies(sized, *_plan(sized, weights, share, most_copies, preference, seed)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _plan(sized, weights, share, most_copies, preference, seed):
    preference = F.log2(F.col("size") + 2) if preference is None else preference
    return mix_plan(sized, weights, share, most_copies, preference, seed), preference, seed


def _copies(sized: DataFrame, plan: DataFrame, preference: Column, seed: int) -> DataFrame:
    within = F.exists("spans", lambda s: (F.col("cell") >= s["low"]) & (F.col("cell") < s["high"])
                      & (F.col("size") <= s["most"]))
    more = within | F.array_contains("picked", F.col("key"))
    return _with_cells(_ranked(sized, preference, seed), plan).withColumn(
        "copies", F.col("certain") + F.coalesce(more, F.lit(False)).cast("int"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    most_copies: int = 2, preference: Column | None = None, seed: int = 20) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, with its own columns."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    found = _plan(stored(sized, "mix_sizes"), weights, share, most_copies, preference, seed)
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    copy = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return _copies(whole, *found).select("row", copy.alias("copy")).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix of 150% of all words, with source weights 5, 2 and 1."""
    docs = tables.documents(spark, tables_dir)
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    return mix_sources(sized)
