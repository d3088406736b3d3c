"""Exact duplicates: equal texts by 128-bit content hash, with the bytes compared in each group.

Two texts are equal when they are identical after dropping white space (blank, tab, line feed,
vertical tab, form feed, carriage return). NULL counts as the empty text. Of equal texts, the row
with the most characters stays, then the one with the smallest id; a NULL id loses every tie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))


def _keyed(docs: DataFrame, digest=F.md5) -> DataFrame:
    return (docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        without_white_space(F.col("text")).alias("content"))
            .withColumn("digest", digest("content")))


def _distinct_texts(keyed: DataFrame) -> DataFrame:
    """One row per distinct text: which row of it stays, and how many rows carry it.

    The hash comes first in the grouping key and the text itself second, so texts that merely
    share a hash stay apart. Copies merge before the shuffle: a text that fills a third of the
    corpus is sent once by each task.
    """
    # ~id orders ids downwards, so the largest pair is the longest text with the smallest id.
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("order")))
    return (keyed.groupBy("digest", "content")
            .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("digest", F.sha2("content", 256).alias("text_sha256"), "group_size",
                    F.bitwise_not("best.order").alias("keep_id")))


def exact_duplicates(docs: DataFrame, digest=F.md5) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), the row that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. ``digest``
    is the 128-bit content hash. Where it collides, the SHA-256 that the result carries anyway
    tells the texts of the group apart.
    """
    keyed = _keyed(docs, digest)
    texts = _distinct_texts(keyed)
    rows = keyed.select("doc_id", "digest", F.sha2("content", 256).alias("text_sha256"))
    return (rows.join(texts, ["digest", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged; one row for each distinct text.

    Rows that repeat both id and text count as copies of each other, so one of them stays.
    """
    # NULL ids get a plain key, so that join and window share one shuffle of the rows.
    key = ["text_sha256", "id", "no_id"]
    kept = _distinct_texts(_keyed(docs)).select(
        "text_sha256", F.coalesce("keep_id", F.lit(0)).alias("id"), F.isnull("keep_id").alias("no_id"))
    rows = docs.select(F.struct("*").alias("row"), F.char_length("text").alias("n_chars"),
                       F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"),
                       F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id"))
    copies = Window.partitionBy(*key).orderBy(F.col("n_chars").desc())
    return (rows.join(kept, key, "left_semi")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*"))
