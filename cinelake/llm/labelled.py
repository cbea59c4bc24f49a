"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> F.Column:
    """Rows kept from training: a third of all ids, by their CRC-32."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, as columns ``id``, ``text`` and ``label``.

    ``labels`` has ``id_col`` and ``label`` (0 or 1; other rows are ignored).
    Held-out rows never enter. Rows are chosen by a hash of their id, so
    reruns choose the same. Null texts count as empty.
    """
    usable = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    order = [F.xxhash64("id"), "id"]
    chosen = usable.where("label = 0").orderBy(*order).limit(per_class)
    chosen = chosen.unionByName(usable.where("label = 1").orderBy(*order).limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # At most twice per_class ids are broadcast.
    return texts.join(F.broadcast(chosen), "id")


def in_order(sample: pa.Table) -> pa.Table:
    """A sample's ``text`` and ``label``, always in the same order."""
    return sample.sort_by("id").select(["text", "label"]).combine_chunks()


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, per_class: int) -> pa.Table:
    """The training rows of :func:`training_rows`, as a local table."""
    return in_order(training_rows(docs, labels, id_col, text_col, per_class).toArrow())
