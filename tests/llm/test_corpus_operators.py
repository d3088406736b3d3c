"""Corpus operators on small made-up rows, odd ones included, against brute force and libraries."""

from __future__ import annotations

import base64
import hashlib
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronodim.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from chronodim.llm.jaccard_join import drop_near_duplicates, jaccard_components
from chronodim.llm.personal_data import KINDS, personal_spans, sanitised_documents
from chronodim.llm.range_shards import range_shards
from chronodim.llm.secret_scan import find_secrets
from chronodim.llm.source_mix import mix_sources, mixed_documents
from chronodim.llm.toxicity import toxicity_scores, without_toxic_documents
from chronodim.llm.trie_bpe import bpe_digests
from chronodim.llm.unigram_counts import UnigramCounter, read_pieces
from chronodim.llm.vector_forest import grow_forest, vector_links

# The last columns clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, target string, size int, row int"


def words(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 10**6, n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    return [(1, " ".join(base), "a"), (2, " ".join(near), "a"), (3, "  ".join(base), None),
            (4, None, "b"), (5, "", "b"), (6, "two words", None), (7, "two words", "a"),
            (8, "x" * 50_000, "b"), (9, " ".join(words(2, 20_000)), "c"), (10, "\t\n", "c"),
            (11, "Ünï ΑΣ 漢字 it's <|endoftext|> 12", "a")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, "t", 1, 2) for t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_longest_then_smallest_id(docs, empty, texts):
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    groups: dict[str, list] = {}
    for i, text, _ in texts:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    for plain, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size) == (min(members)[1], len(members))
            assert got[i].text_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert exact_duplicates(empty).count() == 0
    kept = drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_duplicates_survive_hash_collisions(docs):
    same_hash = exact_duplicates(docs, digest=lambda text: F.lit("one hash for all"))
    assert sorted(same_hash.collect()) == sorted(exact_duplicates(docs).collect())


def test_shards_are_gapless_and_even(spark, empty):
    rows = [(i, "y" * (i % 50) if i % 3 else "copy", "s", None, None, None) for i in range(3000)]
    got = range_shards(spark.createDataFrame(rows, SCHEMA), 7).collect()
    assert len(got) == 3000
    for shard in range(7):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert sum(r.size for r in own) == pytest.approx(sum(r.size for r in got) / 7, rel=0.05)
    assert range_shards(empty, 7).count() == 0


def test_mix_meets_capped_targets(spark, docs, empty):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), "abc"[min(2, i % 7)], None, None, None) for i in range(2000)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), (3, 1, 2)).collect()
    for size in {r.source_size for r in got}:
        own = [r for r in got if r.source_size == size]
        assert own[0].target <= 2 * size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=5)
        assert all(r.taken <= 2 * r.size for r in own)
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert mix_sources(docs, (3, 1, 2)).count() == docs.count()
    assert mixed_documents(docs, (3, 1, 2)).columns == docs.columns
    assert mix_sources(empty, (3, 1, 2)).count() == 0


def test_similar_texts_share_a_component(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, 3, 90).collect()}
    assert [got[i][1] for i in (1, 2, 3)] == [1, 1, 1]
    assert got[6] == (1, 6) and got[7] == (1, 6)
    assert all(got[i] == (0, i) for i in (4, 5, 10))
    assert jaccard_components(empty).count() == 0
    assert drop_near_duplicates(docs, 3, 90).count() == docs.count() - 3


def test_similar_texts_of_very_different_length_meet(spark):
    long = [f"w{i}" for i in range(240)]
    frame = spark.createDataFrame([(1, " ".join(long[:100])), (2, " ".join(long))], "doc_id long, text string")
    assert [r.component_id for r in jaccard_components(frame, 1, 40).collect()] == [1, 1]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    every = np.concatenate([base, base[:40] + rng.normal(size=(40, 16)) * 0.1, base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*every.tolist(), *odd])]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = every / np.linalg.norm(every, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    assert [got[i].n_links for i in range(len(every))] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(every), len(rows)))
    assert got[340].component_id == 0 and not got[340].kept


def clustered(rng, n: int) -> np.ndarray:
    """Unit vectors, a third of them in one cluster with cosines of about 0.7."""
    spread = rng.normal(size=(n, 64)) / 8
    spread[:n // 3] = 0.3 ** 0.5 * spread[:n // 3] + 0.7 ** 0.5 * np.eye(64)[0]
    return spread / np.linalg.norm(spread, axis=1, keepdims=True)


def beside(rng, units: np.ndarray, cosine: float) -> np.ndarray:
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    return cosine * units + (1 - cosine ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)


def test_deep_trees_keep_pairs_at_the_threshold_together():
    rng = np.random.default_rng(8)
    forest = grow_forest(clustered(rng, 12_000), 2_000_000, 0.9)
    one = clustered(rng, 3000)
    a, b = forest.leaves(one), forest.leaves(beside(rng, one, 0.9))
    assert (a[..., None] == b[:, :, None]).any((1, 2, 3)).mean() > 0.995


def test_vector_links_of_clusters_match_brute_force(spark):
    rng = np.random.default_rng(9)
    base = clustered(rng, 5000)
    every = np.concatenate([base, beside(rng, base[::5], 0.91)])
    frame = spark.createDataFrame(list(enumerate(every.tolist())), "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in vector_links(frame).collect())
    true = (every @ every.T >= 0.9).sum() - len(every)
    assert 0.995 * true <= found <= true


def test_bpe_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    got = {r.doc_id: r for r in bpe_digests(docs, path).collect()}
    for i, text, _ in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_unigram_counts_equal_the_library():
    from tokenizers import Tokenizer, models

    pieces = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("aba", -3.0), ("▁", -1.5), ("▁a", -2.5), ("bb", -1.9)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    counter, rng = UnigramCounter(pieces), np.random.default_rng(4)
    for _ in range(500):
        word = "▁" + "".join(rng.choice(list("abbaz"), rng.integers(0, 12)))
        assert counter.count_word(word) == len(library.encode(word).ids)


def test_unigram_counts_bytes_of_unknown_characters():
    from tokenizers import Tokenizer, models

    pieces = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.5), ("▁a", -2.5), ("é漢", -3.0)]
    every_byte = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *every_byte, *pieces], unk_id=0, byte_fallback=True))
    counter, rng = UnigramCounter(pieces, byte_fallback=True), np.random.default_rng(5)
    for _ in range(500):
        word = "▁" + "".join(rng.choice(list("abzé漢😀"), rng.integers(0, 12)))
        assert counter.count_word(word) == len(library.encode(word).ids)
    assert counter.count_word("▁😀😀") == 9
    assert read_pieces(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")[1]


def test_terms_that_disclose_an_address_are_redacted(spark):
    # Made up for the test: one invented project name always stands beside one invented address.
    rows = [(i, f"{' '.join(words(i, 12))} Zorblat jo@example.com {' '.join(words(i + 50, 12))}") for i in range(6)]
    rows += [(i, " ".join(["common", *words(i, 20)])) for i in range(100, 140)] + [(200, None), (201, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_spans(frame).collect()}
    assert [KINDS[s.kind] for s in got[0]] == ["term", "email"]
    assert all(got[i] == [] for i in (100, 200, 201))
    clean = {r.doc_id: r.text for r in sanitised_documents(frame).collect()}
    assert "<name> <email>" in clean[0] and "Zorblat" not in clean[0] and clean[200] is None


def test_terms_disclose_at_any_distance_and_support(spark):
    # Names and addresses are made up for the test.
    common = "the quick brown fox jumps over a lazy dog and then it runs away from all of them".split()
    notice = f"Quibbleton {' '.join(common)} write to qb@example.com"
    once = f"Vexforth {' '.join(common * 3)} vf@example.com"
    rows = [(i, " ".join([*common, "write", "to"])) for i in range(400)] + [(i, notice) for i in range(400, 420)]
    frame = spark.createDataFrame([*rows, (500, once)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitised_documents(frame).collect()}
    assert clean[400] == notice.replace("Quibbleton", "<name>").replace("qb@example.com", "<email>")
    assert clean[500] == once.replace("Vexforth", "<name>").replace("vf@example.com", "<email>")
    assert clean[0] == rows[0][1]


def test_structured_secrets_are_confirmed():
    # Keys and tokens are made up for the test: right structure, meaningless numbers.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'test'})}.{'A' * 43}"
    numbers = b"".join(b"\x02\x08" + bytes([i + 1] * 8) for i in range(9))
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    base, more = find_secrets(f"see {token} and {key} but not {'QUJD' * 20}; password: hunter22")
    assert [s.kind for s in base] == ["assign"]
    assert sorted(s.kind for s in more) == ["der_key", "signed_token"]
    assert find_secrets("") == ([], [])


def test_encoded_keys_are_found_whatever_surrounds_them():
    # Keys are made up for the test: right structure, meaningless numbers.
    numbers = b"".join(b"\x02\x0a" + bytes([i + 1] * 10) for i in range(9))
    data = b"\x30" + bytes([len(numbers)]) + numbers
    key = base64.b64encode(data).decode().rstrip("=")
    lines = [key[i:i + 64] for i in range(0, len(key), 64)]
    ssh = base64.b64encode(b"\0\0\0\x0bssh-ed25519\0\0\0\x20" + bytes(range(32))).decode().rstrip("=")
    pem = "-----BEGIN KEY-----\n" + "\n".join(lines) + "\n-----END KEY-----\n"
    for text, encoded, kind in [
            (f"{key}\nNext line", key, "der_key"), (f"{'b' * 50}\n{key}\nabc", key, "der_key"),
            (json.dumps({"key": pem}), "\\n".join(lines), "der_key"),
            (json.dumps(json.dumps({"key": pem})), "\\\\n".join(lines), "der_key"),
            ("key: |\r\n  " + "\r\n  ".join(lines) + "\r\n  more", "\r\n  ".join(lines), "der_key"),
            (f"0x{data.hex().upper()}.", data.hex().upper(), "der_key"), (data.hex(), data.hex(), "der_key"),
            (f"ssh-ed25519 {ssh}\nNext", ssh, "ssh_key")]:
        start = text.index(encoded)
        assert find_secrets(text)[1] == [(start, kind, start + len(encoded))]


def test_toxicity_learns_held_out_texts(spark, docs, empty):
    # The insults are invented words.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        text = [f"w{k}" for k in rng.integers(0, 500, 60)]
        if i % 4 == 0:
            text[int(rng.integers(0, 60))] = f"grumblo{chr(97 + i % 26)}"
        rows.append((i, " ".join(text).replace("1", "a").replace("2", "b"), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity_scores(frame, frame, F.col("doc_id") < 400).where("doc_id >= 400").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in got]) > 0.95
    assert without_toxic_documents(docs, empty.selectExpr("doc_id", "size as toxic"), F.lit(True)).count() == docs.count()
