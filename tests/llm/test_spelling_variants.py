"""Spelling variants against a comparison of all words. All words are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

from sensorframe.llm import spelling_variants as spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _words(rng, n):
    """Words that share many frequent grams, and near words of them."""
    parts = ["inter", "nation", "al", "ization", "trans", "form", "er", "aaa", "ab", "é"]
    words = set()
    while len(words) < n:
        w = "".join(rng.choices(parts, k=rng.randint(2, 4)))[:14]
        for _ in range(3):
            at = rng.randrange(len(w))
            words.add(w[:at] + rng.choice(["", rng.choice("abé"), w[at] + rng.choice("abé")]) + w[at + 1 :])
        words.add(w)
    return sorted(w for w in words if len(w) >= 7)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RARE", 20)  # so that grams of a few hundred words count as frequent
    rng = random.Random(6)
    words = {w: rng.choice([2, 3, 20, 40, 200, 400, 5000]) for w in _words(rng, 500)}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert set(got) == set(words)
    near = {w: [o for o in words if _near(w, o)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        r = got[w]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (words[w], len(near[w]), forms[w], words.get(forms[w]), root), w


def test_counts_cover_whole_texts(spark):
    texts = [None, "", "1 2", "Station STATION station's stations", "über" * 3 + " Ñandúes ñandúes", "station " * 200_000]
    got = {r.word: r.n for r in spelling.count_words(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()}
    assert got == {"station": 200_003}
    many = Counter({r.word: r.n for r in spelling.count_words(spark.createDataFrame([("Überall überall überall",)], "text string")).collect()})
    assert many == {"überall": 2}  # only A-Z are lower-cased


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
