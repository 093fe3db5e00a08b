"""SuperMinHash signatures and near duplicates against plain Python.  All texts are made up."""

import random
import re

import numpy as np
import pytest

from thesisflow.llm import super_min_hash


def one_by_one(elements, places):
    """The signature by its definition: every element shuffles the places for itself."""
    steps = np.arange(1, places + 1, dtype=np.uint64) * super_min_hash.DRAW
    best = [np.iinfo(np.uint64).max] * places
    for e in elements:
        order = list(range(places))
        for draw in range(places):
            value = int(super_min_hash.mix(np.array([e], np.uint64) + steps[draw])[0])
            k = draw + ((value & 0xFFFFFF) * (places - draw) >> 24)
            order[draw], order[k] = order[k], order[draw]
            best[order[draw]] = min(best[order[draw]], value >> 8 | draw << 56)
    return best


def test_signatures_follow_the_definition():
    rng = np.random.default_rng(1)
    sizes = [3, 0, 1, 40, 400]
    sets = rng.integers(0, 1 << 63, sum(sizes)).astype(np.uint64)
    bounds = np.cumsum([0, *sizes])
    found = super_min_hash.signatures(sets, bounds, 20)
    assert found.tolist() == [one_by_one(sets[i:j], 20) for i, j in zip(bounds, bounds[1:])]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for size in (5, 50, 500):
        for _ in range(200):
            own = rng.integers(0, 1 << 63, size * 6 // 5).astype(np.uint64)
            a, b = own[:size], own[size // 5:]
            found = super_min_hash.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            errors.append((found[0] == found[1]).mean() - (size - size // 5) / len(own))
    assert abs(np.mean(errors)) < 0.005
    assert np.std(errors) < 0.04


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def all_pairs(rows, width, percent):
    """Per row: doc_id, size of its set, the least id that its links lead to, and the number of its links."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    links = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= percent * len(a | b)]
             for i, a in enumerate(sets)]
    least = [r[0] for r in rows]
    for _ in rows:
        new = [min(least[i], *(least[j] for j in own)) if own else least[i] for i, own in enumerate(links)]
        if new == least:
            break
        least = new
    return sorted((r[0], len(s), c, len(own)) for r, s, c, own in zip(rows, sets, least, links))


@pytest.mark.parametrize("width", [2, 5])
def test_duplicates_match_all_pairs(spark, width):
    rng = random.Random(4)
    base = sentence(rng, 60)
    texts = [None, "", " \n\t", "one", "one", "One two", base, base.upper(), sentence(rng, 30_000)]
    for _ in range(3):
        base = sentence(rng, 120).split()
        for _ in range(60):
            words = list(base)
            for i in rng.sample(range(120), rng.randint(0, 12)):
                words[i] = f"w{rng.randrange(10 ** 9)}"
            texts.append(" ".join(words))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    rows.append(rows[6])  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, class string").repartition(3)
    found = super_min_hash.near_duplicates(docs, width, 80)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found.collect()) == \
        all_pairs([r[:2] for r in rows], width, 80)
    assert found.filter("kept <> (doc_id = component_id)").count() == 0
    assert super_min_hash.near_duplicates(docs.limit(0)).collect() == []
