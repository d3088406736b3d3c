"""Spelling variants of words: each word's near words, and the frequent form that it belongs to.

Two words are near if one inserted, deleted or replaced character turns one into the other. To find
such pairs without comparing all words, a word is seen as the binary vector of its letters, with one
dimension for the first ``a``, one for the second, and so on. Near words differ in at most two
dimensions. The letters are dealt into ``PARTS`` parts; two differences spoil two parts at most, so
near words agree in all others for some choice of two parts to leave out. Every such choice is a
signature, near words share at least one, and an equi-join on signatures finds them all.

Letters alone do not tell ``listen`` from ``silent``. One change also leaves the first or the second
half of a word alone, so each signature is made twice, with either half in it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.storage import stored

PARTS = 4
# Shorter words are left out: most of them have near words by chance.
LEAST_LENGTH = 7
CAPITALS, SMALL = (bytes(range(a, a + 26)).decode() for a in (65, 97))


def text_words(docs: DataFrame, least: int = LEAST_LENGTH, text: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of at least ``least`` Latin letters in the whole texts.

    Letters are A-Z, a-z and the code points U+00C0 to U+00FF; only A-Z are lower-cased. NULL and
    empty texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return (docs.select("doc_id", F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", CAPITALS, SMALL)))


def _part(letters: Column, number: int) -> Column:
    return F.array_join(F.filter(letters, lambda c: F.pmod(F.xxhash64(c), F.lit(PARTS)) == number), "")


def _signed(words: DataFrame) -> DataFrame:
    """``word, n, signature`` for every signature of each word.

    Of two near words, the shorter one's half is common to both. A word of even length has one half
    for words of its length and longer ones, and a smaller one for shorter words.
    """
    size, half = F.char_length("word"), F.col("half")
    parts = [f"part_{k}" for k in range(PARTS)]
    cut = (words.withColumn("letters", F.array_sort(F.split("word", "")))
           .withColumns({name: _part(F.col("letters"), k) for k, name in enumerate(parts)})
           .withColumn("half", F.explode(F.sequence(F.floor((size - 1) / 2), F.floor(size / 2)))))
    ends = [F.substr("word", F.lit(1), half), F.substr("word", size - half + 1)]
    signatures = [F.xxhash64(F.lit(side), end, F.lit(number), *kept) for side, end in enumerate(ends)
                  for number, kept in enumerate(combinations(parts, PARTS - 2))]
    return cut.select("word", "n", F.explode(F.array(*signatures)).alias("signature"))


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b`` with ``a < b`` for every pair of near words of the distinct ``word, n``."""
    sides = [_signed(words).select("signature", F.col("word").alias(s), F.col("n").alias(f"n_{s}")) for s in "ab"]
    # A threshold ends the comparison early; beyond it the distance is -1.
    one_change = F.levenshtein("a", "b", 1) == 1
    return (sides[0].join(sides[1], "signature").where((F.col("a") < F.col("b")) & one_change)
            .select("a", "n_a", "b", "n_b").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every ``word, form``: follow the forms to the last.

    A form is more frequent than its word, so there are no circles, and each round doubles the steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(onward, "root", "left")
                       .select("word", F.coalesce("_next", "root").alias("root"),
                               F.col("_next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(occurrences: DataFrame, least_n: int = 2, dominance: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words that occur at least ``least_n`` times.

    ``occurrences`` has a row with ``word`` for each occurrence; words of fewer than
    ``LEAST_LENGTH`` characters and NULL are left out, other columns ignored. ``n_near`` counts the near words. ``form`` is the one
    of them with the largest ``n`` (of equals the first in code-point order) if that is at least
    ``dominance`` (above 1) times the word's own, else NULL. ``root`` follows the forms to the last; a
    word without a form is its own root.
    """
    words = stored(occurrences.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word")
                   .agg(F.count("word").alias("n")).where(F.col("n") >= least_n), "words")
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    near = (both.groupBy(F.col("a").alias("word"), F.col("n_a").alias("n"))
            .agg(F.count("b").alias("n_near"), F.min(F.struct(-F.col("n_b"), "b")).alias("top"))
            .select("word", "n_near", F.col("top.b").alias("form"), (-F.col("top.col1")).alias("form_n"),
                    (-F.col("top.col1") >= dominance * F.col("n")).alias("dominated")))
    near = stored(near.select("word", "n_near", *[F.when(F.col("dominated"), F.col(c)).alias(c)
                                                  for c in ("form", "form_n")]), "variants")
    return (words.join(near, "word", "left")
            .join(_roots(near.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
