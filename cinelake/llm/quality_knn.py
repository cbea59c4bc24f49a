"""Text quality by votes of the most similar labelled texts.

A text is counted as word shapes (``Aa,``, ``A!``, ``|``), repeated words and
common short words, weighted as in latent semantic analysis and projected on
the leading singular vectors of a labelled sample. The sample's vectors are
small and bounded, so every task holds them all and takes exact cosine
products, block by block. The nearest labelled texts vote with weights that
grow with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.labelled import held_out, training_sample
from cinelake.llm.storage import table
from cinelake.llm.words import Words, hashed_words

TERMS = 2048
SHORT = 3  # bytes of words counted by themselves
VECTOR = 48
NEIGHBOURS = 15
SHARPNESS = 8
BLOCK = 1024  # texts counted and compared together


def term_counts(words: Words) -> np.ndarray:
    """Share of each hashed term among a text's words, square-rooted; one row per text."""
    shapes = words.shapes()
    whole = words.hashes()
    short = words.end - words.start <= SHORT
    again = np.zeros(len(whole), bool)
    again[1:] = (whole[1:] == whole[:-1]) & (words.row[1:] == words.row[:-1])
    rows = np.concatenate([words.row, words.row[short], words.row[again]])
    half = np.uint64(TERMS // 2)
    terms = np.concatenate([shapes % half, half + whole[short] % (half - np.uint64(1)), np.full(again.sum(), TERMS - 1, np.uint64)])
    counts = np.bincount(rows * TERMS + terms.astype(np.int64), minlength=words.n_rows * TERMS).reshape(-1, TERMS)
    sizes = np.maximum(np.diff(words.bounds), 1)
    return np.sqrt(counts / sizes[:, None]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVotes:
    """Labelled vectors and the projection that made them."""

    projection: np.ndarray  # (TERMS, VECTOR), term weights included
    vectors: np.ndarray  # (labelled texts, VECTOR), of length 1
    labels: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Weighted share of label 1 among each text's neighbours; the labels' mean without any."""
        counts = term_counts(words)
        out = np.empty(len(counts))
        for at in range(0, len(counts), BLOCK):
            out[at : at + BLOCK] = self.votes(_unit(counts[at : at + BLOCK] @ self.projection))
        return out

    def votes(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosine = vectors @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 0) ** SHARPNESS
        total = weight.sum(1)
        share = (weight * self.labels[nearest]).sum(1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-12, share, self.labels.mean()), 0, 1)


def fit(sample: pa.Table) -> NeighbourVotes:
    """Latent-semantic vectors of a labelled sample (columns ``text`` and ``label``)."""
    counts = [term_counts(words) for chunk in sample["text"].chunks for words in hashed_words(chunk)]
    counts = np.concatenate(counts) if counts else np.zeros((0, TERMS), np.float32)
    weight = np.log((len(counts) + 1) / ((counts > 0).sum(0) + 1)) + 1
    weighted = counts * weight.astype(np.float32)
    values, axes = np.linalg.eigh(weighted.T @ weighted)
    projection = (weight[:, None] * axes[:, np.argsort(-values)[:VECTOR]]).astype(np.float32)
    return NeighbourVotes(projection, _unit(counts @ projection), sample["label"].to_numpy().astype(np.float64))


def quality_scores(docs: DataFrame, model: NeighbourVotes, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, from its whole text alone; null counts as empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under 2 MB, whatever the input's size
    kept = [c for c in docs.columns if c not in ("score", text_col)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(words) for words in hashed_words(batch[text_col])]
            score = pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [score], names=[*kept, "score"])

    return docs.select(*kept, text_col).mapInArrow(scored, docs.select(*kept).schema.add("score", "double"))


def document_quality(spark: SparkSession, tables: str, per_class: int = 1500) -> DataFrame:
    """Score the whole ``documents`` table by at most ``per_class`` texts of each ``labels.quality``."""
    docs = table(spark, tables, "documents")
    labels = table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(training_sample(docs, labels, "doc_id", "text", per_class))
    scored = quality_scores(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
