"""Likely deposits for vendor entries whose title matches none exactly: an exact similarity join of title words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thesisflow.functions.text import fold_ascii, strip_accents
from thesisflow.operators.linkage import author_key


def title_words(title: Column) -> Column:
    """The distinct words of a title without accents, case and punctuation, longest first."""
    words = F.split(F.upper(strip_accents(title)), r"[^\p{L}\p{Nd}]+")
    by_length = F.array_sort(F.transform(F.array_distinct(F.array_remove(words, "")),
                                         lambda w: F.struct((-F.char_length(w)).alias("order"), w.alias("word"))))
    return F.transform(by_length, lambda w: w["word"])


def _keyed(rows: DataFrame, author: str, title: str, least: float) -> DataFrame:
    """Add the author key, the title's words and its first words, one of which every similar title shares."""
    size = F.size("words")
    # Similar sets of n words share at least ceil(least * n), so they can't all lie behind the first n + 1 less that many.
    first = size - F.ceil(size * least - 1e-9) + 1
    return (rows.select("*", F.upper(author_key(F.col(author))).alias("author_key"), title_words(F.col(title)).alias("words"))
            .filter(F.col("author_key").isNotNull() & (size > 0))
            .withColumn("first_words", F.slice("words", 1, first.cast("int"))))


def vendor_title_candidates(gateway: DataFrame, ingests: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """For each vendor entry without an exact title match, the deposits by the same author with a similar title.

    Similarity is the number of words in both titles divided by the number in either.  Entries and deposits meet on the
    author key and one of the first words of their titles.  The longest words, which are seldom common ones, come first,
    so an author key shared by very many theses is spread over the words of their titles.

    Returns one row per pair at or above ``min_similarity``, and one with a NULL deposit for an entry without any:
    pq_id, isbn, title, merritt_ark, local_id, obj_title, similarity.
    """
    known = ingests.select(fold_ascii("obj_title").alias("_t")).filter("_t is not null").distinct()
    entries = (gateway.select("pq_id", "isbn", "author", "title", fold_ascii("title").alias("_t"))
               .join(known, "_t", "left_anti").drop("_t"))
    e = _keyed(entries.select("pq_id", "author", "title"), "author", "title", min_similarity)
    d = _keyed(ingests.select("merritt_ark", "local_id", "obj_title", "obj_creator"), "obj_creator", "obj_title",
               min_similarity)
    e = e.select("pq_id", "author_key", F.col("words").alias("e_words"), F.col("first_words").alias("e_first"),
                 F.explode("first_words").alias("word"))
    d = d.select("merritt_ark", "local_id", "obj_title", "author_key", "words", "first_words",
                 F.explode("first_words").alias("word"))
    common = F.size(F.array_intersect("e_words", "words"))
    pairs = (e.join(d, ["author_key", "word"])
             # A pair that meets on several words counts at the first of them.
             .filter(F.col("word") == F.array_intersect("e_first", "first_words")[0])
             .select("pq_id", "merritt_ark", "local_id", "obj_title",
                     (common / (F.size("e_words") + F.size("words") - common)).alias("similarity"))
             .filter(F.col("similarity") >= min_similarity))
    return entries.join(pairs, "pq_id", "left").select(
        "pq_id", "isbn", "title", "merritt_ark", "local_id", "obj_title", "similarity")
