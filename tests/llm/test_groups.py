"""Groups of linked items and of similar texts, against plain versions of the same rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chronodim.llm.components import connected_components
from chronodim.llm.jaccard_join import jaccard_components
from chronodim.llm.vector_forest import _binary, _likely, grow_forest, sketches, vector_links


def smallest_reachable(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_hubs_chains_and_odd_links(spark):
    rng = random.Random(4)
    links = [(900, i) for i in range(1000, 1400)]  # a hub that is its component's smallest node
    links += [(5000, i) for i in range(2000, 2300)]  # and one that is the largest
    links += [(i, i + 1) for i in range(300)]
    links += [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(250)]
    frame = spark.createDataFrame([*links, (7, 7), (None, 3), (4, None)], "one long, two long")
    real = [(a, b) for a, b in links if a != b]
    want = smallest_reachable({n for pair in real for n in pair}, real)
    got = [(r.node, r.component) for r in connected_components(frame).collect()]
    assert len(got) == len(want) and dict(got) == want


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_texts_match_every_pair_compared(spark, width, percent):
    """Random texts with small changes, repeats, texts of few words, odd white space and none at all."""
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one", "One", "one two", " ", "É a b", "é a b"]
    for _ in range(60):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.choice((4, 30, 90, 200)))]
        for _ in range(rng.randint(1, 5)):
            texts.append(rng.choice((" ", "\n", "  ")).join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(("NEW", "new", "A"))
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(frame, width, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_sketches_lose_no_pair_at_the_threshold(spark):
    """A leaf's sketches keep every pair that exact cosine links, spiky vectors included."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(200, 48)) * rng.choice((1.0, 0.05), (200, 48))
    base[:20, 0] = 40
    every = np.concatenate([base, base + rng.normal(size=base.shape) * 0.3])
    units = every / np.linalg.norm(every, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9).sum(1) > 1
    forest = spark.sparkContext.broadcast(grow_forest(units, 100, 0.9))
    leaf = int(forest.value.leaves(every)[0, 0, 0])
    table = pa.table({"id": np.arange(400), "block": np.zeros(400, np.int64), "sketch": _binary(sketches(every))})
    found = _likely(forest, 0.9)(tuple(pa.scalar(v) for v in (leaf, 48, 0, 0)), table)
    assert linked.any() and set(np.flatnonzero(linked)) <= set(found.column("id").to_pylist())


def test_vectors_in_odd_tables(spark):
    """No rows; ids that are NULL or repeat; columns whose names the operator uses itself."""
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_links(empty).count() == 0
    rows = [(1, [1.0, 0.0], 5, "x"), (1, [1.0, 0.1], 5, "x"), (None, [0.0, 1.0], 6, "y"), (3, [2.0, 0.0], 7, "z")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, size int, leaf string")
    got = sorted((r.vec_id or 0, r.component_id or 0) for r in vector_links(frame).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (3, 1)]
