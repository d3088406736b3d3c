"""Prepare the documents of a data folder for language-model training, stage by stage.

Toxic documents go, then exact and near duplicates; what is left is mixed by source and encoded.
Each stage works on the table that the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronodim.llm import jobs
from chronodim.llm.exact_dedup import drop_exact_duplicates
from chronodim.llm.jaccard_join import drop_near_duplicates
from chronodim.llm.source_mix import mixed_documents
from chronodim.llm.storage import stored
from chronodim.llm.toxicity import without_toxic_documents
from chronodim.llm.trie_bpe import encoded_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic_documents(docs, jobs.labels(spark, sf_dir), ~jobs.held_out())


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encoded_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the training corpus made of ``<sf_dir>/documents.parquet``."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
