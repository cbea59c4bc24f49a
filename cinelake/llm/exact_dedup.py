"""Exact deduplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text: its digest, the
id of the row that stands for it and how many rows carried it. It is bucketed
and sorted by digest, so the anti-join of a new batch reads it in place and
only the batch is shuffled. Texts are compared after lower-casing A-Z; all
other characters count as they are. Batches are reduced to one row per digest
before any join, so a text that fills a third of a batch stays cheap.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import table


def digest_column(text: str) -> F.Column:
    """Hex SHA-256 of a text with A-Z lower-cased; null counts as empty.

    ``lower`` changes letters beyond A-Z, so it serves only texts that hold
    nothing but ASCII, where both agree.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(value) == F.char_length(value)
    lowered = F.when(ascii_only, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.sha2(lowered, 256)


class DigestIndex:
    """The digests of every text taken in so far, kept in a catalog table.

    ``buckets`` fixes the table's layout when it is created; choose it so that
    one bucket fits a task (128 million digests are about 10 GB).
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64):
        self.spark = spark
        self.name = name
        self.buckets = buckets

    def rows(self) -> DataFrame:
        """Columns ``digest``, ``keep_id``, ``group_size``: one row per text and batch that brought it first."""
        return self.spark.table(self.name)

    def add(self, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Append the batch's unseen texts to the index and return those new rows.

        Of equal texts within the batch the largest id stands for the text. A
        text the index holds already keeps the row that brought it first.
        Null ids lose to any other id. An empty batch adds nothing.
        """
        texts = batch.select(F.col(id_col).alias("id"), digest_column(text_col).alias("digest"))
        return self.add_digests(texts)

    def add_digests(self, texts: DataFrame) -> DataFrame:
        """``add`` for rows whose digest is known: columns ``id`` and ``digest``."""
        groups = texts.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        exists = self.spark.catalog.tableExists(self.name)
        if exists:
            known = self.rows().select("digest")
            groups = groups.join(known.hint("merge"), "digest", "left_anti")
        batch_id = uuid.uuid4().hex
        (
            groups.withColumn("batch", F.lit(batch_id))
            .repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .saveAsTable(self.name)
        )
        return self.rows().where(F.col("batch") == batch_id).drop("batch")


def exact_duplicates(batch: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of the batch with the row that stays for its text.

    Returns ``id_col``, ``keep_id``, ``group_size`` (rows of the batch that
    brought the text), ``kept`` and ``text_sha256``. With an index that
    already holds a text, its ``keep_id`` is the earlier row, so no row of the
    batch is kept. Null texts count as empty texts. A row without an id is not
    kept when a row with one has the same text; rows that only their missing
    or repeated ids could tell apart are kept or dropped together.
    """
    texts = batch.select(F.col(id_col).alias("id"), digest_column(text_col).alias("digest"))
    index.add_digests(texts)
    known = index.rows().select("digest", "keep_id", "group_size")
    return texts.join(known, "digest", "left").select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def documents_exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the whole ``documents`` table into a new digest index."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    return exact_duplicates(table(spark, tables, "documents"), index)
