"""How the sources of a language differ in their words, and the terms that set each one apart.

Every (language, source) group gives each term of the language's vocabulary a
smoothed share ``p``, in whole billionths. Two sources are as far apart as the
sum of the differences of their shares.

The terms that stand out in a group are found without comparing all terms of
all groups in one place. A larger count in the group and a smaller one in the
language never lower a term's lead, and ties go to the earlier term. So a term
that ``k`` earlier ones match or beat in both counts is not among the first
``k``. Each partition keeps the others, its skyband; the union of the
skybands is small, and only there are leads computed and ranked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import staged, table

# Runs of letters and of characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
PRIOR = 5
# Terms counted by a task before it passes them on, and shares compared at once.
HELD_TERMS = 300_000
BLOCK_SHARES = 50_000

COUNTS = "lang string, source string, term string, n long, documents long"


def _counted(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, documents) in held.items():
        terms = list(n)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(n.values(), pa.int64()),
                pa.array([documents[t] for t in terms], pa.int64()),
            ],
            names=["lang", "source", "term", "n", "documents"],
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, summed over as many rows as memory allows."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            terms = TERM.findall(text.as_py().lower())
            n, documents = held.setdefault((lang, source), (Counter(), Counter()))
            n.update(terms)
            documents.update(set(terms))
        if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
            yield from _counted(held)
            held = {}
    yield from _counted(held)


def vocabulary_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms found in enough documents of a language: ``n`` by source and ``lang_n`` over all its sources."""
    # Dealt by term, so that one shuffle serves the sums by source and by language.
    counted = docs.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    return (
        by_source.withColumns({"lang_n": F.sum("n").over(term), "lang_documents": F.sum("documents").over(term)})
        .where(F.col("lang_documents") >= least_documents)
        .select("lang", "source", "term", "n", "lang_n")
    )


def _share(n: str, total: str) -> F.Column:
    """The smoothed share of a term, exact at any size."""
    return F.expr(f"1 + CAST(({n} + {PRIOR}) AS DECIMAL(20, 0)) * {SCALE} div {total}")


def group_totals(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per group: the totals that its own and its language's shares divide by.

    ``rest`` is the share of a term that the group lacks, and ``blocks`` the
    number of parts in which the language's shares are compared.
    """
    in_group = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    in_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
    in_lang = in_lang.agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_n"))
    smoothing = F.coalesce("terms", F.lit(0)) * PRIOR
    sources = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    return (
        groups.join(in_group, ["lang", "source"], "left")
        .join(in_lang, "lang", "left")
        .select(
            "lang",
            "source",
            (F.coalesce("n", F.lit(0)) + smoothing).alias("total"),
            (F.coalesce("lang_n", F.lit(0)) + smoothing).alias("lang_total"),
            F.ceil(F.coalesce("terms", F.lit(0)) * sources / BLOCK_SHARES).alias("blocks"),
        )
        .withColumn("rest", F.when(F.col("total") > 0, _share("0L", "total")).otherwise(0))
        .withColumn("blocks", F.greatest("blocks", F.lit(1)))
    )


def _distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one block of its terms."""
    names = sources["source"].combine_chunks()
    codes = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    columns = pa.compute.index_in(terms["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
    shares = np.tile(sources["rest"].to_numpy(), (codes.max(initial=-1) + 1, 1))
    shares[codes, columns] = terms["p"].to_numpy()
    apart = np.stack([np.abs(shares - shares[:, [i]]).sum(0) for i in range(len(names))])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table(
        {
            "lang": sources["lang"].combine_chunks().take(pa.array(one)),
            "source": names.take(pa.array(one)),
            "item": names.take(pa.array(other)),
            "value": apart[one, other],
        }
    )


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """``value`` for every two sources of a language: how far apart their shares are, over all terms."""
    shares = terms.join(totals, ["lang", "source"]).select(
        "lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", _share("n", "total").alias("p")
    )
    sources = totals.select("lang", F.expr("explode(sequence(0L, blocks - 1))").alias("block"), "source", "rest")
    parts = shares.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
    apart = parts.applyInArrow(_distances, "lang string, source string, item string, value long")
    return apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def skyband(high: np.ndarray, low: np.ndarray, k: int, rows: int = 512) -> np.ndarray:
    """Which rows fewer than ``k`` earlier ones match or beat: as much in ``high``, as little in ``low``."""
    keep = np.zeros(len(high), bool)
    for at in range(0, len(high), rows):
        h, w = high[at : at + rows], low[at : at + rows]
        before = np.flatnonzero(keep[:at])
        beaten = ((high[before, None] >= h) & (low[before, None] <= w)).sum(0)
        beaten += np.triu((h[:, None] >= h) & (w[:, None] <= w), 1).sum(0)
        keep[at : at + rows] = beaten < k
    return keep


def _skybands(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the skyband so far of the group that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            groups = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
            new = np.flatnonzero(np.logical_or.reduce([np.diff(g) != 0 for g in groups])) + 1
            bounds = [0, *new.tolist(), len(rows)]
            n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
            keep = np.concatenate([skyband(n[a:b], lang_n[a:b], k) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            yield from rows.slice(0, bounds[-2]).filter(pa.array(keep[: bounds[-2]])).to_batches()
            held = rows.slice(bounds[-2]).filter(pa.array(keep[bounds[-2] :]))
        if held is not None:
            yield from held.to_batches()

    return skybands


def leading_terms(terms: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Terms among which each group's first ``k`` are, with their lead ``value`` over the language's share."""
    sorted_terms = terms.select("lang", "source", "term", "n", "lang_n").sortWithinPartitions("lang", "source", "term")
    bands = sorted_terms.mapInArrow(_skybands(k), "lang string, source string, term string, n long, lang_n long")
    lead = _share("n", "total") - _share("lang_n", "lang_total")
    leads = bands.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), lead.alias("value"))
    return leads.where("value > 0")


def audit_sources(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the ``top`` terms that set each source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in
    each, and other columns are ignored. Terms are lower-cased (A-Z only) runs
    of letters and of characters beyond ASCII; those in fewer than
    ``least_documents`` documents of a language are left out.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, ties by item). Part ``pair`` has one row for every other source of
    the language, at distance 0 when the language has no terms. Part ``term``
    has the terms with a larger share in the source than in the language. A
    source alone in its language, without such terms, has no row; repeated
    rows count each time; no documents give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = staged(vocabulary_counts(docs, least_documents), "vocabulary")
    totals = staged(group_totals(docs.select("lang", "source").distinct(), terms), "source_totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).cast("int").alias("rank")
    pairs = source_distances(terms, totals).select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked)
    leads = leading_terms(terms, totals, top).select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked)
    return pairs.unionByName(leads.where(F.col("rank") <= top))


def documents_source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the sources of the whole ``documents`` table."""
    return audit_sources(table(spark, tables, "documents"))
