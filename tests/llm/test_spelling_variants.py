"""Spelling variants against all pairs of words.  All texts are made up."""

import random
import re
from collections import Counter

from thesisflow.llm import spelling_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    found = {w: [v for v in words if near(w, v)] for w in words}
    forms = {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            forms[w] = best
    out = []
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, n, len(found[w]), words.get(forms.get(w))))
    return sorted(out)


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    stems += ["letter", "leter", "lettter", "ttttt", "tttttt", "ttttttt", "straße", "strasse", "Éclair", "éclair"]
    texts = [None, "", " 1 2 ", "x" * 40_000]
    for _ in range(250):
        words = []
        for w in rng.choices(stems, weights=[1 / (i + 1) for i in range(len(stems))], k=25):
            i = rng.randrange(len(w))
            words.append(rng.choice([w, w, w, w.upper(), w[:i] + w[i + 1:], w[:i] + rng.choice("abc") + w[i:],
                                     w[:i] + "b" + w[i + 1:]]))
        texts.append(rng.choice([" ", "-", "0", "\n"]).join(words))
    texts += texts[-5:]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string").repartition(4)
    found = spelling_variants.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(texts)


def test_forms_are_followed_to_the_last(spark):
    words = ["aaaaa"] * 3 + ["aaaab"] * 6 + ["aaabb"] * 12 + ["aabbb"] * 24 + ["abbbb"] * 48
    docs = spark.createDataFrame([(" ".join(words),)], "text string")
    assert {r.word: r.root for r in spelling_variants.spelling_variants(docs).collect()} == dict.fromkeys(words, "abbbb")
    assert spelling_variants.spelling_variants(docs.limit(0)).collect() == []


def test_equal_endings_share_a_state():
    words = sorted(a + b for a in ("ab", "cd", "e") for b in ("ing", "ed", ""))
    _, states = spelling_variants.minimal_acceptor(words)
    assert len(states) == 8
    assert spelling_variants.one_edit_pairs(["cat", "at", "cut", "cart", "dog"]) == {
        ("at", "cat"), ("cat", "cut"), ("cat", "cart")}
