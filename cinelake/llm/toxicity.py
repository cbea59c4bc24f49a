"""Toxicity scores from a small convolutional network over hashed words.

A word's embedding is the sum of those of its hash and of the hashes of its
first four and five bytes, so inflected forms share what is learned. Filters
over one, two and three words are pooled by their maximum over the whole text
and weighed by a logistic layer. Training runs in numpy on a bounded sample:
one part sets the embeddings' first dimension to how much more often toxic
texts hold a word, a second trains all weights, a third sets the decision
threshold of each language. The language is guessed from a text's own function
words. Scores are shifted so that a text on its language's threshold gets
``DECISION``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.labelled import held_out, in_order, training_rows
from cinelake.llm.storage import table
from cinelake.llm.words import Words, hashed_words

DECISION = 0.7
BUCKETS = 1 << 18
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (None, 4, 5)
# Function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is that with for",
    "de": "der die und das nicht ist mit den",
    "fr": "le les et des une dans est pour",
    "es": "el los y del una por las con",
}


def word_buckets(words: Words) -> np.ndarray:
    """Embedding rows of each word: one for the word and one for each prefix."""
    hashes = [words.hashes(longest) + np.uint64(k) for k, longest in enumerate(PREFIXES)]
    return (np.stack(hashes, 1) % np.uint64(BUCKETS)).astype(np.int32)


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    lists = [next(hashed_words(pa.array([text]))).hashes() for text in FUNCTION_WORDS.values()]
    hashes, codes = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.argsort(hashes)
    return hashes[order], codes[order]


_FUNCTION = _function_words()


def languages(words: Words) -> np.ndarray:
    """Guessed language of each text: its number in ``FUNCTION_WORDS``, or one past for none."""
    hashes, codes = _FUNCTION
    own = words.hashes()
    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
    hit = hashes[at] == own
    n = len(FUNCTION_WORDS)
    votes = np.bincount(words.row[hit] * n + codes[at[hit]], minlength=words.n_rows * n).reshape(-1, n)
    return np.where(votes.max(1, initial=0) > 0, votes.argmax(1), n)


NO_SAMPLE = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})


@dataclass
class TextConvolution:
    """Weights of the network; ``embedding`` has a row per bucket."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, DIMENSIONS, FILTERS)
    bias: np.ndarray  # (widths, FILTERS)
    weights: np.ndarray  # (widths * FILTERS)
    intercept: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest answer of every filter in each text (0 at least), and optionally where it was found."""
        vectors = self.embedding[buckets].sum(1)
        n = len(bounds) - 1
        best = np.zeros((n, len(WIDTHS), FILTERS), np.float32)
        at = np.zeros((n, len(WIDTHS), FILTERS), np.int64) if places else None
        for k, width in enumerate(WIDTHS):
            long = np.flatnonzero(np.diff(bounds) >= width)
            if not len(long):
                continue
            m = len(vectors) - width + 1
            answers = sum(vectors[j : j + m] @ self.filters[k][j] for j in range(width)) + self.bias[k]
            for start in bounds[1:-1]:  # windows that run into the next text answer nothing
                answers[max(start - width + 1, 0) : start] = 0
            best[long, k] = np.maximum(np.maximum.reduceat(answers, bounds[:-1][long]), 0)
            if places:
                for i in long:
                    at[i, k] = answers[bounds[i] : bounds[i + 1] - width + 1].argmax(0) + bounds[i]
        return best, at

    def logits(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        best, _ = self.pooled(buckets, bounds)
        return best.reshape(len(best), -1) @ self.weights + self.intercept

    def scores(self, words: Words) -> np.ndarray:
        """Scores from 0 to 1; a text on its language's threshold gets ``DECISION``."""
        if len(words.start):
            z = self.logits(word_buckets(words), words.bounds)
        else:
            z = np.full(words.n_rows, self.intercept)
        z = z - self.thresholds[languages(words)] + np.log(DECISION / (1 - DECISION))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _texts(sample: pa.Table) -> list[tuple[np.ndarray, int]]:
    """Word buckets and guessed language of each text of a sample."""
    out = []
    for chunk in sample["text"].chunks:
        for words in hashed_words(chunk):
            buckets, bounds, spoken = word_buckets(words), words.bounds, languages(words)
            out += [(buckets[a:b], spoken[i]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    return out


def _more_often(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each bucket, the log ratio of its share of toxic and of other texts, rare ones near 0."""
    counts = np.zeros((2, BUCKETS), np.float32)
    for buckets, label in zip(texts, labels, strict=True):
        counts[label, np.unique(buckets)] += 1
    n = np.maximum(np.bincount(labels, minlength=2), 1)
    share = (counts + 2 * n[:, None] / n.sum()) / (n[:, None] + 2)
    return np.log(share[1] / share[0])


def train(sample: pa.Table, steps: int = 800, rate: float = 0.02, seed: int = 0) -> TextConvolution:
    """Fit the network to a sample with columns ``text`` and ``label``."""
    rng = np.random.default_rng(seed)
    found, labels = _texts(sample), sample["label"].to_numpy().astype(int)
    texts, spoken = [t for t, _ in found], np.array([s for _, s in found], int)
    order = rng.permutation(len(texts))
    counted, fitted, judged = np.split(order, [int(len(order) * 0.4), int(len(order) * 0.75)])
    embedding = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = _more_often([texts[i] for i in counted], labels[counted])
    filters = [rng.normal(0, 0.05, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 1 / len(f)
    net = TextConvolution(embedding, filters, np.full((len(WIDTHS), FILTERS), -0.5, np.float32), np.full(len(WIDTHS) * FILTERS, 0.1))
    net.intercept = -1.0
    batches: list[np.ndarray] = []
    for _ in range(steps if len(fitted) else 0):
        batches = batches or np.array_split(rng.permutation(fitted), -(-len(fitted) // 32))
        batch = batches.pop()
        _step(net, [texts[i] for i in batch], labels[batch], rate)
    _set_thresholds(net, [texts[i] for i in judged], labels[judged], spoken[judged])
    return net


def _step(net: TextConvolution, texts: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the words that won a filter's maximum carry it."""
    buckets = np.concatenate(texts)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    if not len(buckets):
        return
    best, at = net.pooled(buckets, bounds, places=True)
    flat = best.reshape(len(best), -1)
    error = 1 / (1 + np.exp(-np.clip(flat @ net.weights + net.intercept, -30, 30))) - labels
    back = (error[:, None] * net.weights).reshape(best.shape) * (best > 0)
    net.weights -= rate * (flat.T @ error / len(texts) + 1e-3 * net.weights)
    net.intercept -= rate * error.mean()
    for k, width in enumerate(WIDTHS):
        text, one = np.nonzero(back[:, k])
        pull = (back[text, k, one] / len(texts)).astype(np.float32)
        net.bias[k] -= rate * np.bincount(one, pull, FILTERS)
        for j in range(width):
            rows = buckets[at[text, k, one] + j]
            vectors = net.embedding[rows].sum(1)
            moved = pull[:, None] * net.filters[k][j][:, one].T
            change = np.zeros((FILTERS, DIMENSIONS), np.float32)
            np.add.at(change, one, pull[:, None] * vectors)
            net.filters[k][j] -= rate * change.T
            np.subtract.at(net.embedding, rows, rate * moved[:, None, :])


def _set_thresholds(net: TextConvolution, texts: list[np.ndarray], labels: np.ndarray, spoken: np.ndarray) -> None:
    """Thresholds with the fewest errors per language, a clean text lost counting five times."""
    if not len(texts):
        return
    z = np.array([net.logits(t, np.array([0, len(t)]))[0] if len(t) else net.intercept for t in texts])

    def cut(chosen: np.ndarray) -> float:
        order = np.sort(z[chosen])
        middles = np.concatenate([order[:1] - 1, (order[1:] + order[:-1]) / 2, order[-1:] + 1])
        clean, toxic = np.sort(z[chosen & (labels == 0)]), np.sort(z[chosen & (labels == 1)])
        wrong = 5 * (len(clean) - np.searchsorted(clean, middles)) + np.searchsorted(toxic, middles)
        tied = middles[wrong == wrong.min()]
        return float(tied[len(tied) // 2])

    overall = cut(np.ones(len(z), bool)) if 0 < labels.sum() < len(labels) else 0.0
    net.thresholds[:] = overall
    for k in range(len(net.thresholds)):
        own = spoken == k
        if min((own & (labels == 0)).sum(), (own & (labels == 1)).sum()) >= 10:
            net.thresholds[k] = cut(own)


def toxicity_scores(
    docs: DataFrame, net: TextConvolution, text_col: str = "text", keep_text: bool = False, score_col: str = "score"
) -> DataFrame:
    """Add ``score_col`` (0 to 1) to every row, from its whole text alone; null counts as empty text.

    The text column is dropped unless ``keep_text``; a column named like the score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)  # 8 MB, whatever the input's size
    kept = [c for c in docs.columns if c != score_col and (keep_text or c != text_col)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(words) for words in hashed_words(batch[text_col])]
            score = pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [score], names=[*kept, score_col])

    schema = docs.select(*kept).schema.add(score_col, "double")
    return docs.select(*dict.fromkeys([*kept, text_col])).mapInArrow(scored, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> TextConvolution:
    """Train on at most ``per_class`` texts of each class; ``labels`` has ``doc_id`` and ``label``.

    One task trains on this bounded sample, so that its texts and gradients take no memory of the driver.
    """
    sample = training_rows(docs, labels, "doc_id", "text", per_class)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        net = train(in_order(pa.Table.from_batches(found)) if found else NO_SAMPLE)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(net)], pa.binary())], names=["net"])

    row = sample.repartition(1).mapInArrow(trained, "net binary").first()
    return pickle.loads(row["net"]) if row else train(NO_SAMPLE)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score the whole ``documents`` table, trained on ``labels.toxic``."""
    docs = table(spark, tables, "documents")
    net = fit_toxicity(docs, table(spark, tables, "labels").select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity_scores(docs.select("doc_id", "text"), net)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted")
    )
