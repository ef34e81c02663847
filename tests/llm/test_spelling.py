"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

from consultlake.llm import spelling_variants
from consultlake.llm.spelling_variants import group_spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_length=5, min_count=3):
    find = re.compile("[A-Za-zÀ-ÿ]+").findall
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts if t for w in find(t))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    rows = {}
    for w in n:
        near = sorted((x for x in n if one_apart(w, x)), key=lambda x: (-n[x], x))
        form = near[0] if near and n[near[0]] >= 2 * n[w] else None
        rows[w] = (form, n[w], len(near), form and n[form])
    roots = {}
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        roots[w] = root
    return {w: (r[0], roots[w], *r[1:]) for w, r in rows.items()}


def found(frame, **options):
    rows = group_spellings(frame, **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_words(rng, n):
    """Words of few syllables, so that grams are frequent, with variants one letter away."""
    words = ["".join(rng.choices(["th", "in", "er", "an", "a", "e"], k=rng.randint(3, 6))) for _ in range(n)]
    for w in words[:n // 2]:
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + "x" + w[i:], w[:i] + "é" + w[i + 1:]]
    return words


def test_variants_match_brute_force(spark):
    rng = random.Random(2)
    words = made_up_words(rng, 400)
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(60)]
    texts += [None, "", "12 -- 34", "STRASSE Straße STRASSE straße strasse Straße"] + ["a" * 40_000] * 3 + ["a" * 39_999] * 7
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = expected(texts)
    assert sum(r[0] is not None for r in want.values()) > 50 and len({r[1] for r in want.values()}) > 50
    assert found(frame) == want


def test_short_words_whose_grams_all_hold_the_change(spark):
    # Every word of five letters out of two: the start and the end of each are shared by many.
    words = ["".join("ab"[i >> k & 1] for k in range(n)) for n in (5, 6, 7) for i in range(2 ** n)]
    texts = [" ".join(w for i, w in enumerate(words) for _ in range(3 + i % 11))]
    assert found(spark.createDataFrame([(t,) for t in texts], "text string")) == expected(texts)


def test_chains_lead_to_their_end_and_ties_to_the_first(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 2)
    counts = {"aaaaab": 3, "aaaabb": 6, "aaabbb": 12, "aabbbb": 24, "abbbbb": 48, "zzzzy": 4, "zzzzx": 8, "zzzzw": 8}
    texts = [" ".join([w] * n) for w, n in counts.items()]
    rows = found(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert rows == expected(texts)
    assert rows["aaaaab"][:2] == ("aaaabb", "abbbbb") and rows["zzzzy"][0] == "zzzzw"


def test_no_texts_give_no_words(spark):
    assert found(spark.createDataFrame([], "text string")) == {}
