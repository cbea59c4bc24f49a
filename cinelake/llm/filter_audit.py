"""What each text filter removes in every order of applying them.

A document is described by the set of filters that it fails. The sets of
filters applied so far form a lattice: an edge adds one filter to a set, and
removes the documents that fail it and nothing applied before. There are only
``n * 2 ** (n - 1)`` edges, so each is summed once. An order of all filters is
a path through the lattice; its steps are read from the edges it takes. The
number of paths that reach an edge and lead on from it weighs its removals in
the sum over all orders (the Shapley value, times the number of orders).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import staged, table

# Bits of the filters that a text fails.
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << k for k in range(5))
FILTERS = "ABCDE"
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes inside a UTF-8 character


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits: all but being a copy."""
    words = text.split()  # at the six ASCII spaces
    failed = SHORT * (len(words) < 100) | REPETITIVE * (100 * len(set(words)) < 80 * len(words))
    capitals, characters = len(text) - len(text.translate(None, CAPITALS)), len(text.translate(None, CONTINUED))
    return failed | SHOUTING * (100 * capitals > 10 * characters) | SYMBOLS * (len(text.translate(None, MARKS)) < len(text))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for text in batch["text"].cast(pa.binary()):
            text = text.as_py() or b""
            failed.append(failed_filters(text))
            digests.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
            names=["doc_id", "part", "failed", "digest"],
        )


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Documents by ``part`` and ``failed`` filters: ``documents``, ``good`` and ``toxic`` ones.

    Of equal texts, all but the one with the smallest ``doc_id`` fail as
    copies. They are counted by subtraction: all documents as copies, less
    each text's first one, so no group of equal texts comes together in a task.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    judged = docs.select("doc_id", part.alias("part"), "text").mapInArrow(
        _judge, docs.select("doc_id", part.alias("part")).schema.add("failed", "integer").add("digest", "binary")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = staged(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failed_filters")
    state = ["part", "failed", "good", "toxic"]
    all_rows = marked.groupBy(*state).agg(F.count(F.lit(1)).alias("documents"))
    first = marked.groupBy("digest").agg(F.min(F.struct("doc_id", *state)).alias("first")).select("first.*")
    first = first.groupBy(*state).agg(F.count(F.lit(1)).alias("documents"))
    copies = all_rows.unionByName(first.withColumn("documents", -F.col("documents")))
    every = copies.withColumn("failed", F.col("failed").bitwiseOR(COPY)).unionByName(first)
    n = F.col("documents")
    return every.groupBy("part", "failed").agg(
        F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """Every edge as (filters applied before, bit of the filter added, orders that take it)."""
    full = (1 << n) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    steps = [(state, 1 << k) for state in range(full + 1) for k in range(n) if not state >> k & 1]
    for state, added in steps:
        reaching[state | added] += reaching[state]
    for state, added in reversed(steps):
        leaving[state] += leaving[state | added]
    return [(state, added, reaching[state] * leaving[state | added]) for state, added in steps]


def interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part.

    ``failures`` has ``part``, ``failed`` (bit ``k`` for the ``k``-th letter of
    ``filters``), ``documents``, ``good`` and ``toxic``. Returns ``part``,
    ``filter_order``, ``step`` (from 1) and document counts: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but gone
    before), ``unique_fails`` (failing this filter alone), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals
    summed over all orders. Steps that remove nothing are there with zeros; a
    part without documents has no rows.
    """
    edges = ", ".join(f"struct({state} AS state, {added} AS added, {orders}L AS orders)" for state, added, orders in lattice_edges(len(filters)))
    fails, before = "(failed & added) <> 0", "(failed & state) <> 0"
    taken = failures.select("*", F.expr(f"inline(array({edges}))"))

    def total(condition: str, what: str = "documents") -> F.Column:
        return F.sum(F.expr(f"CASE WHEN {condition} THEN {what} ELSE 0 END"))

    removals = taken.groupBy("part", "state", "added").agg(
        total("(failed & (state | added)) = 0").alias("kept"),
        total(f"{fails} AND NOT {before}").alias("removed"),
        total(f"{fails} AND {before}").alias("redundant"),
        total("failed = added").alias("unique_fails"),
        total(f"{fails} AND NOT {before}", "good").alias("good_lost"),
        total(f"{fails} AND NOT {before}", "toxic").alias("toxic_lost"),
        F.first("orders").alias("orders"),
    )
    shapley = removals.groupBy("part", "added").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    bit = {letter: 1 << k for k, letter in enumerate(filters)}
    steps = [
        ("".join(order), k + 1, sum(bit[f] for f in order[:k]), bit[order[k]]) for order in permutations(filters) for k in range(len(filters))
    ]
    # As many rows as there are orders and steps, whatever the input.
    paths = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, added int")
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return removals.join(shapley, ["part", "added"]).join(F.broadcast(paths), ["state", "added"]).select("part", "filter_order", "step", *counts)


def documents_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the five filters over the whole ``documents`` table, by language.

    A text fails A with under 100 words, B when under 80% of its words are
    distinct, C with over 10% capitals, D with any of ``#$%&*|``, and E as a
    copy of a document with a smaller id.
    """
    return interactions(failure_counts(table(spark, tables, "documents"), table(spark, tables, "labels")))
