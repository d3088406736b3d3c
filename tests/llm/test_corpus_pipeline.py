"""The corpus pipeline from raw documents to token ids, on small made-up tables with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

# "row", "copy", "family" and "id" clash with names that the stages use inside.
DOCUMENTS = "doc_id long, text string, lang string, source string, row int, copy string, family long, id string"


def folder(spark, path, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def prose():
    """Clean texts of forty words that no two documents share."""
    return [" ".join(f"calm{chr(97 + i % 26)}{chr(97 + k % 26)}{'xyz'[k % 3] * (1 + i // 26)}" for k in range(40))
            for i in range(120)]


def test_stages_keep_clean_documents_and_one_of_each_group(spark, tmp_path, prose):
    extra = (1, "c", 2, "i")
    near = " ".join([*prose[0].split()[:-1], "other"])
    rows = [(i, text, "en", "ab"[i % 2], *extra) for i, text in enumerate(prose)]
    # An exact copy, a near copy, a repeated row, and rows with NULL in every column.
    rows += [(900, prose[1], None, None, *extra), (901, near, "en", "a", *extra), rows[2],
             (902, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    data = folder(spark, tmp_path, rows, [(i, 1, 0) for i in range(50)] + [(None, None, None)])

    docs, left = corpus_pipeline.jobs.documents(spark, data), {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, data)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert made.columns == docs.columns
        docs = corpus_pipeline.stored(made, "stage")
        left[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)
    assert len(left["toxicity"]) == len(rows)
    assert left["exact duplicates"] == sorted([*range(120), 901, 902], key=str)
    assert left["near duplicates"] == sorted([*range(120), 902], key=str)
    assert set(left["token ids"]) <= set(left["near duplicates"])
    assert len(left["token ids"]) >= len(left["near duplicates"])


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [])).count() == 0
