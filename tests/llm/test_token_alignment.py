"""Token alignment against a walk over both token lists."""

from __future__ import annotations

import os
import random
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from chronodim.llm.token_alignment import aligned_blocks, bitmaps, pair_counts, postings_of, token_alignment
from chronodim.llm.trie_bpe import byte_symbols


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def walk(text: str | None, a_side, b_side, value: dict[str, int]) -> tuple[list, list[str], int, int]:
    """Links and written groups of one text, by the libraries' own encoders."""
    if not text:
        return [], [], 0, 0
    a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
    raw = [[bytes(map(value.__getitem__, a_side.id_to_token(i))) for i in a],
           [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
            for i in b for p in [b_side.id_to_piece(i)]]]
    if any(b"".join(r) != f" {text}".encode() for r in raw):
        return [], [], 0, 0
    owner = [[i for i, piece in zip(ids, pieces) for _ in piece] for ids, pieces in zip((a, b), raw)]
    ends = [np.cumsum([len(p) for p in pieces]).tolist() for pieces in raw]
    links = [(owner[0][end - 1], owner[1][end - 1]) for end in sorted({*ends[0], *ends[1]})]
    common = sorted({*ends[0]} & {*ends[1]})
    parts = [([], []) for _ in common]
    for k, ids in enumerate((a, b)):
        for i, end in zip(ids, ends[k]):
            parts[bisect_left(common, end)][k].append(str(i))
    groups = ["|".join(map(",".join, part)) for part in parts]
    return links, groups, len(a), len(b)


def test_alignment_matches_the_libraries(spark, files):
    import sentencepiece
    import tokenizers

    rng = random.Random(2)
    pieces = ["the ", "tion", "é", "  ", "\n", "日本", "😀", "<s>", "<|endoftext|>", "▁", "'s", "12", "\x00", "ing of "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " ", " " * 120_000 + "x", "word " * 20_000, "the tion"] + ["the same text"] * 70
    rows = [(i % 210, t, i) for i, t in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long").repartition(3)

    a_side = tokenizers.Tokenizer.from_file(files[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=files[1])
    value = {c: b for b, c in enumerate(byte_symbols())}
    walked = [walk(t, a_side, b_side, value) for t in texts]
    count = Counter(link for links, *_ in walked for link in links)
    top = Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    wanted = [(i, n_a, n_b, len(groups), len(links), sum(count[x] == top[x[1]] for x in links),
               sum(count[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
              for (i, *_), (links, groups, n_a, n_b) in zip(rows, walked)]
    assert sorted(map(tuple, token_alignment(docs, *files).collect())) == sorted(wanted)

    counted = {(r.a, r.b): (r.n_docs, r.n_links) for r in pair_counts(aligned_blocks(docs, *files)).collect()}
    in_docs = Counter(link for links, *_ in walked for link in set(links))
    assert counted == {link: (in_docs[link], n) for link, n in count.items()}


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], "doc_id int, text string")
    found = token_alignment(empty, *files)
    assert found.collect() == [] and found.columns[0] == "doc_id"


def test_bitmaps_keep_every_link():
    rng = np.random.default_rng(1)
    links = np.stack([rng.integers(0, 3, 5000), rng.integers(0, 2, 5000) ** 3, rng.integers(0, 900, 5000) ** 2 // 900])
    found: Counter = Counter()
    for part in bitmaps(links, 900):
        rows, texts = postings_of(part["docs"], pa.array(part["bits"]))
        for row, text in zip(rows.tolist(), texts.tolist()):
            found[part["a"][row], part["b"][row], text] += 1 << max(0, int(part["plane"][row]) - 1)
    assert found == Counter(map(tuple, links.T.tolist()))
