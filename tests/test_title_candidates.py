"""Likely deposits for vendor entries, against all pairs.  All names and titles are made up."""

import random
import re
import unicodedata

import pytest

from thesisflow.operators.title_candidates import vendor_title_candidates


def words(title):
    plain = "".join(c for c in unicodedata.normalize("NFKD", title or "") if not unicodedata.combining(c)).upper()
    return {w for w in re.split(r"[\W_]+", plain) if w}


def author(name):
    plain = "".join(c for c in unicodedata.normalize("NFKD", name or "") if not unicodedata.combining(c))
    found = re.match(r"^([^,]+),\s+([A-Za-z0-9_]+)", plain)
    return found and found[0].upper()


def fold(title):
    return title and re.sub("[A-Z]", lambda m: m[0].lower(), title)


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_candidates_match_all_pairs(spark, least):
    rng = random.Random(5)
    vocabulary = ["salt", "marsh", "Étude", "straße", "the", "of", "a", "tides", "2020", "delta", "growth", "in"]
    names = ["Núñez, Ana María", "NUNEZ, ANA", "Smith, J", "Plato", None]
    title = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(1, 7)))
    titles = [title() for _ in range(60)]
    edited = [rng.choice([t, t.upper(), t.replace(" ", ": "), t + " " + t, t.replace("marsh", "")]) for t in titles]
    # Most theses share one author key.
    deposits = [(f"ark{i}", f"id{i}", t, rng.choice(names[:2] * 5 + names)) for i, t in enumerate(titles)]
    deposits += [("none", "x", None, names[0]), ("blank", "x", " - ", names[0])]
    entries = [(f"p{i}", "isbn", rng.choice(names[:2] * 5 + names), t) for i, t in enumerate(edited)]
    entries += [("q1", "isbn", names[0], None), ("q2", None, names[0], "?!"), ("q3", "isbn", None, titles[0] + "!")]
    known = {fold(d[2]) for d in deposits if d[2] is not None}
    expected = []
    for pq_id, isbn, name, t in entries:
        if t is not None and fold(t) in known:
            continue
        own, found = words(t), []
        for ark, local_id, other, creator in deposits:
            both = own | words(other)
            if own and words(other) and author(name) and author(name) == author(creator) \
                    and len(own & words(other)) / len(both) >= least:
                found.append((pq_id, isbn, t, ark, local_id, other, len(own & words(other)) / len(both)))
        expected += found or [(pq_id, isbn, t, None, None, None, None)]
    got = vendor_title_candidates(
        spark.createDataFrame(entries, "pq_id string, isbn string, author string, title string"),
        spark.createDataFrame(deposits, "merritt_ark string, local_id string, obj_title string, obj_creator string"), least)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert any(row[3] for row in expected)
