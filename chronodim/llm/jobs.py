"""Corpus jobs: each applies one operator to a whole table of the data folder.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``documents.parquet``
(``doc_id, text, lang, source``), ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm.exact_dedup import exact_duplicates
from chronodim.llm.jaccard_join import jaccard_components
from chronodim.llm.language_id import text_languages
from chronodim.llm.personal_data import KINDS, personal_spans, span_list
from chronodim.llm.range_shards import range_shards
from chronodim.llm.secret_scan import secret_spans
from chronodim.llm.source_mix import mix_sources
from chronodim.llm.token_alignment import token_alignment
from chronodim.llm.toxicity import toxicity_scores
from chronodim.llm.trie_bpe import bpe_digests
from chronodim.llm.unigram_counts import read_pieces, token_counts
from chronodim.llm.vector_forest import vector_links

SHARDS = 40
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def held_out(parts: int = 3, part: int = 1) -> Column:
    """Whether a document's label is kept from training, to test a classifier on it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all documents with the same text."""
    return exact_duplicates(documents(spark, data_dir))


def shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards of near-equal bytes for parallel training readers."""
    return (range_shards(documents(spark, data_dir), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def mix_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that the sources meet their target weights."""
    return mix_sources(documents(spark, data_dir), SOURCE_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return jaccard_components(documents(spark, data_dir), width=3, percent=90)


def unigram_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document under a 32,000-piece vocabulary, for planning token budgets."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(documents(spark, data_dir), *read_pieces(f"{folder}/piece_bpe_32k.model"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers of each document, and terms that disclose them."""
    found = personal_spans(documents(spark, data_dir))
    counts = [F.size(F.filter("base", lambda s, k=k: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, access keys and encoded keys in each document."""
    return secret_spans(documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the ids is held out of training."""
    scores = toxicity_scores(documents(spark, data_dir), labels(spark, data_dir), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def bpe_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return bpe_digests(documents(spark, data_dir), f"{folder}/word_bpe_49k.json")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more."""
    return vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least=0.9)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut each document, to move token data between them."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment(documents(spark, data_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text; a quarter of the ids is held out of training."""
    kept = held_out(4, 2)
    return (text_languages(documents(spark, data_dir), ~kept)
            .select("doc_id", kept.alias("held_out"), "lang_pred", "score"))
