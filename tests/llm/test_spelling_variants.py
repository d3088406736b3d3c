"""Near words and their forms against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from chronodim.llm.spelling_variants import spelling_variants, text_words


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str]) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    close = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(close[w]), n.get(form.get(w)))
    return out


def test_forms_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = []
    for _ in range(40):
        word = "".join(rng.choice("abéñ") for _ in range(rng.randint(7, 11)))
        words += [word] * rng.choice([2, 30, 400])
        for _ in range(6):
            i = rng.randrange(len(word))
            edited = word[:i] + rng.choice(["", "a", "ñ", word[i] * 2]) + word[i + 1:]
            words += [edited] * rng.choice([1, 2, 3, 40])
    # Chains of forms, ties of the largest n, and words at the least length.
    words += ["letters"] * 2 + ["lettters"] * 20 + ["letttters"] * 200 + ["abcdefg"] * 2
    words += ["abcdefgh"] * 20 + ["xabcdefg"] * 20
    rows = spark.createDataFrame([(i, w) for i, w in enumerate([*words, None, ""])], "n long, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(rows).collect()}
    assert found == expected(words)
    assert found["letters"][:2] == ("lettters", "letttters")
    assert found["abcdefg"][0] == "abcdefgh"


def test_words_of_odd_texts(spark):
    texts = [None, "", "short Wörterbuch ÉCOLIERS x", "naïveté·naïveté 12abcdefgh", "y" * 100_000, "ΑΒΓabcdefg"]
    docs = spark.createDataFrame([(i % 5, t, "de") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = sorted((r.doc_id, r.word) for r in text_words(docs).collect())
    assert found == sorted([(2, "wörterbuch"), (2, "ÉcoliersÉ"[:-1]), (3, "naïveté"), (3, "naïveté"),
                            (3, "abcdefgh"), (4, "y" * 100_000), (0, "abcdefg")])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("nothing",)] * 3, "word string")).collect() == [
        ("nothing", None, "nothing", 3, 0, None)]
