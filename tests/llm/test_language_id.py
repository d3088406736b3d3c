"""Languages told from text, on invented words of four alphabets of syllables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chronodim.llm.language_id import UNDETERMINED, WINDOW, ByteNetwork, text_languages, windows_of

import numpy as np
import pyarrow as pa

SYLLABLES = {"aa": "ka ro mi tesh ol", "bb": "ção ñe rra lo que", "cc": "sch ung ü ber ein", "dd": "дом ра ли сто ку"}


def text_of(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_told(spark):
    rng = random.Random(8)
    rows = [(i, text_of(lang, rng.choice([3, 30, 200]), rng), lang) for i in range(800)
            for lang in [rng.choice(sorted(SYLLABLES))]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 -- !", "aa"), (903, text_of("cc", 30_000, rng), None),
           (904, "1 2 3 " * 5_000 + text_of("dd", 400, rng), None), (904, text_of("aa", 50, rng), None)]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows + odd],
                                 "doc_id long, text string, lang string, source string, score double")
    held = F.col("doc_id") % 4 == 2
    found = text_languages(docs, ~held & (F.col("doc_id") < 900)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    right = [by_id[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert [tuple(by_id[i])[1:] for i in (900, 901, 902)] == [(UNDETERMINED, 0.0)] * 3
    assert by_id[903].lang_pred == "cc"
    assert {r.lang_pred for r in found if r.doc_id == 904} == {"dd", "aa"}


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id int, text string, lang string")
    assert sorted(map(tuple, text_languages(docs, F.lit(True)).collect())) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert text_languages(docs.limit(0), F.lit(True)).collect() == []


def test_lookups_equal_the_filters():
    network = ByteNetwork(["aa", "bb", "cc"])
    network.output[:] = np.random.default_rng(2).normal(0, 1, network.output.shape)
    windows, first = windows_of(pa.array(["é" * WINDOW, "", "abc def"]))
    assert first.tolist() == [0, 2, 3] and len(windows) == 4
    direct = network._softmax(network._pooled(windows)[0])
    assert np.allclose(direct, network.shares(windows), atol=1e-5)
