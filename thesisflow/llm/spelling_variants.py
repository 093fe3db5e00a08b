"""Group spelling variants: words that differ by one letter, led back to the most common form.

The near pairs of a vocabulary are what a finite-state composition accepts: the vocabulary's acceptor, a transducer
that makes exactly one edit, and the acceptor again.  One edit leaves either the first or the second half of a word
untouched.  So the acceptor is cut at its halfway states: the words that lead to one such state (those with the same
first half) form a partition, and likewise, read backwards, those with the same second half.  Each partition's small
acceptor is minimised and composed on its own; no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thesisflow.llm.tables import stored

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in whole texts: word, n.  Only A-Z are put in lower case."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def minimal_acceptor(words: list[str]) -> tuple[int, list[tuple[bool, tuple[tuple[str, int], ...]]]]:
    """Initial state and states (final, arcs) of the least automaton that accepts just these sorted, distinct words."""
    states: list[tuple[bool, tuple[tuple[str, int], ...]]] = []
    known: dict[tuple, int] = {}

    def state(low: int, high: int, depth: int) -> int:
        final = len(words[low]) == depth
        arcs, i = [], low + final
        while i < high:
            letter, j = words[i][depth], i + 1
            while j < high and words[j][depth] == letter:
                j += 1
            arcs.append((letter, state(i, j, depth + 1)))
            i = j
        own = (final, tuple(arcs))
        if own not in known:  # equal endings share one state
            known[own] = len(states)
            states.append(own)
        return known[own]

    return state(0, len(words), 0), states


def one_edit_pairs(words: list[str]) -> set[tuple[str, str]]:
    """All pairs of these words that differ by exactly one inserted, deleted or replaced letter, each pair once."""
    initial, states = minimal_acceptor(sorted(words))

    @cache
    def both(x: int, y: int) -> list[str]:
        """After the edit: the endings accepted from both states."""
        if x > y:
            return both(y, x)
        (final, arcs), (other_final, other_arcs) = states[x], states[y]
        found = [""] if final and other_final else []
        other = dict(other_arcs)
        for letter, target in arcs:
            if letter in other:
                found += [letter + end for end in both(target, other[letter])]
        return found

    @cache
    def edited(x: int) -> set[tuple[str, str]]:
        """Before the edit, both acceptors stand in the same state: the pairs of endings one edit apart."""
        arcs = states[x][1]
        found = set()
        for i, (letter, target) in enumerate(arcs):
            found |= {(letter + a, letter + b) for a, b in edited(target)}
            found |= {(end, letter + end) for end in both(x, target)}
            for other_letter, other in arcs[i + 1:]:
                found |= {(letter + end, other_letter + end) for end in both(target, other)}
        return found

    return edited(initial)


def _halves(words: DataFrame, least_length: int) -> DataFrame:
    """The words by shared half: half, length, first (whether it is the first half), members (rest, n).

    Partners have ``length`` letters, or one of them has one more.  So each word stands under its own length and under
    the length before it.
    """
    size = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).filter(
        F.col("length") >= least_length)
    head = F.expr("length div 2")
    tail = F.col("length") - head

    def side(first: bool, half: Column, rest: Column) -> Column:
        return F.struct(F.lit(first).alias("first"), half.alias("half"), rest.alias("rest"))

    rows = rows.select("n", "length", F.inline(F.array(
        side(True, F.substring("word", F.lit(1), head), F.substring("word", head + 1, size)),
        side(False, F.substring("word", size - tail + 1, tail), F.substring("word", F.lit(1), size - tail)))))
    return (rows.groupBy("first", "length", "half").agg(F.collect_list(F.struct("rest", "n")).alias("members"))
            .filter(F.size("members") > 1))


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs of ``words (word, n)`` that differ by one letter, each once: word, n, near, near_n."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[str, int, str, int]] = []
            for first, length, half, members in zip(*(batch.column(c).to_pylist()
                                                      for c in ("first", "length", "half", "members"))):
                times = {m["rest"]: m["n"] for m in members}
                short = length - len(half)
                for a, b in one_edit_pairs(list(times)):
                    if len(a) > len(b):
                        a, b = b, a
                    # Two of the longer words meet under their own length, and words that also share the first half there.
                    if len(a) > short or (not first and b.startswith(a)):
                        continue
                    x, y = (half + a, half + b) if first else (a + half, b + half)
                    out.append((x, times[a], y, times[b]))
            columns = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                ["word", "n", "near", "near_n"])

    return _halves(words, least_length).mapInArrow(compose, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms (word, form)`` to the last: word, root.  Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if not step.filter("moved").limit(1).count():
            return roots
        roots = step.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead each word of ``docs`` back to its common form.

    ``docs`` needs text; other columns are ignored.  Words are runs of Latin letters (with accents) in whole texts, of
    ``least_length`` letters and ``least_count`` occurrences or more.  Null and empty texts have no words, repeated rows
    count again, and a table without words gives an empty result.

    Returns one row per word: word, form (its near word of largest count, if that is ``ratio`` times the word's own;
    ties go to the smaller word), root (where the forms lead in the end; the word itself without a form), n (its count),
    n_near (how many words differ from it by one letter) and form_n (the form's count).
    """
    words = stored(count_words(docs).filter((F.col("n") >= least_count) & (F.char_length("word") >= least_length)),
                   "spelling_words")
    pairs = stored(near_words(words, least_length), "spelling_pairs")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    common = F.col("best.near_n") >= ratio * F.col("n")
    best = stored(best.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"),
                              F.when(common, F.col("best.near_n")).alias("form_n")), "spelling_forms")
    roots = _roots(best.filter("form is not null"))
    return (words.join(best, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
