"""Shards keep equal texts together, scans match plain patterns, and the labelled sample is bounded."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronodim.llm import texts, toxicity
from chronodim.llm.personal_data import find_personal_data
from chronodim.llm.range_shards import place_groups, range_shards
from chronodim.llm.secret_scan import find_secrets

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.mark.parametrize("shards", [3, 8])
def test_equal_texts_that_fit_share_a_shard(spark, shards):
    rng = random.Random(shards)
    rows = [(i, f"text {i} " + "x" * rng.randint(0, 60), "a", None) for i in range(3000)]
    for group, copies in enumerate((900, 300, 250, 120, 40, 2)):  # the first exceeds a shard
        rows += [(10_000 * (group + 1) + i, f"copied text {group} " * 4, "b", "") for i in range(copies)]
    rows += [(None, None, None, None), (None, "", None, None), (5, "text", None, None), (5, "text", None, None)]
    got = range_shards(spark.createDataFrame(rows, SCHEMA), shards).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    held = Counter()
    for shard in range(shards):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        held[shard] = sum(r.size for r in own)
    mean = sum(held.values()) / shards
    assert all(abs(h - mean) < 0.05 * mean for h in held.values())
    places, sizes = {}, Counter()
    for r in got:
        places.setdefault(r.text_crc32, set()).add(r.shard)
        sizes[r.text_crc32] += r.size
    assert all(len(places[t]) == 1 for t in places if sizes[t] < 0.5 * mean)


def test_a_group_is_parted_only_when_no_shard_has_room():
    place, held = place_groups({1: {1: 15, 2: 15}, 2: {1: 50, 2: 49}, 3: {1: 60, 2: 61}}, 3, 100)
    assert place[2, 1] == place[2, 2] and place[1, 1] == place[1, 2] and place[3, 1] != place[3, 2]
    assert sum(held) == 250
    assert place_groups({}, 2, 0.0) == ({}, [0, 0])


def test_base_patterns_match_their_plain_form():
    """Made-up strings of the characters that the patterns look for."""
    rng = random.Random(3)
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    numbers = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    runs = re.compile(r"[0-9a-f]+")
    for _ in range(5000):
        text = "".join(rng.choice("a1@.-_ é") for _ in range(rng.randint(0, 40)))
        found = find_personal_data(text)
        assert [(s.start, s.end) for s in found if s.kind == "email"] == [m.span() for m in mail.finditer(text)]
        assert [(s.start, s.end) for s in found if s.kind == "ip"] == [
            m.span() for m in numbers.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        text = "".join(rng.choice("ab01f" * 6 + "G \n") for _ in range(80))
        assert [(s.start, s.end) for s in find_secrets(text)[0] if s.kind == "hex"] == [
            m.span() for m in runs.finditer(text) if len(m[0]) >= 24]


def test_labelled_sample_takes_each_id_once_and_bounded_bytes(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 40, "x" * 100) for i in range(400)] + [(50, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 60, i % 2) for i in range(120)] + [(1, None), (2, 7)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(docs, labels, F.lit(True))
    assert sorted((r.doc_id, r.toxic, r.text) for r in sample.collect()) == [
        *((i, i % 2, "x" * 100) for i in range(40)), (50, 0, "")]
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 1050)
    assert 10 <= toxicity.labelled_sample(docs, labels, F.lit(True)).count() <= 11


def test_a_worker_may_hash_nothing_first(monkeypatch):
    monkeypatch.setattr(texts, "_POWERS", {})
    for nothing in ([], [""]):
        assert len(texts.words_of(pa.array(nothing, pa.string())).hash) == 0
