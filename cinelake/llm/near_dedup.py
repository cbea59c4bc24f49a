"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

1. Every text becomes the set of its five-word shingles and a signature of
   ``POSITIONS`` 16-bit minimum hashes. Texts with equal sets go on as one.
2. Two sets of the wanted similarity differ in a limited number of positions,
   given in ``ERRORS`` (beyond that with a chance under one in 100,000). Cut
   into half as many chunks, such signatures differ in at most one position of
   some chunk.
   Each chunk is therefore indexed once for each position left out, and all
   pairs within the distance share a key.
3. Signatures that share a key are compared in blocks of bounded size. Only
   links that join separate groups are passed on, never all pairs.
4. Documents connected that way are few and alike. Their whole shingle sets
   are compared, again in blocks, and confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.storage import staged, table
from cinelake.llm.words import Words, hashed_words, mix

SHINGLE = 5
POSITIONS = 48
# Positions that may differ from so many percent of similarity on.
ERRORS = {85: 19, 80: 23}
# Rows compared with one another in one block, and shingles held by one.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(7)
_ODD = _random.integers(0, 1 << 31, POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _random.integers(0, 1 << 32, POSITIONS, dtype=np.uint32)
_WEIGHT = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    With fewer than five words the whole sequence is the only shingle; a text
    without words has none.
    """
    hashes, bounds = words.hashes(), words.bounds
    n = max(len(hashes) - SHINGLE + 1, 0)
    windows = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        windows += hashes[k : k + n] * _WEIGHT[k]
    windows = mix(windows)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= SHINGLE:
            yield np.unique(windows[start : end - SHINGLE + 1])
        elif end > start:
            some = hashes[start:end]
            yield mix(np.array([(some * _WEIGHT[: len(some)]).sum() + np.uint64(len(some))], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit minimum hashes of a set under ``POSITIONS`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        least = np.minimum(least, ((low[None, at : at + 4096] ^ _FLIP[:, None]) * _ODD[:, None]).min(1))
    # The smallest values share their leading bits, so later ones tell them apart.
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2")


def index_keys(signatures: np.ndarray, errors: int) -> np.ndarray:
    """A row's keys: for each chunk and each position left out of it, the rest of the chunk."""
    n = len(signatures)
    edges = np.linspace(0, POSITIONS, (errors + 1) // 2 + 1).round().astype(int)
    values = mix(signatures.astype(np.uint64) + (np.arange(POSITIONS, dtype=np.uint64) << np.uint64(16)))
    keys = np.empty((n, POSITIONS), np.uint64)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        keys[:, start:end] = values[:, start:end].sum(1, dtype=np.uint64)[:, None] - values[:, start:end]
    return mix(keys + np.arange(POSITIONS, dtype=np.uint64)).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch["text"]):
            sizes, first, second, signs = [], [], [], []
            for shingles in shingle_sets(words):
                sizes.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64))
                second.append(mix(shingles ^ np.uint64(0x5555)).sum(dtype=np.uint64))
                signs.append(signature(shingles).tobytes())
            ids = batch["doc_id"].slice(words.first_row, words.n_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.array(sizes, np.int64)),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.array(signs, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_1", "set_2", "signature"],
            )


def _keys(errors: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(-1, POSITIONS)
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), POSITIONS)
            yield pa.RecordBatch.from_arrays([pa.array(index_keys(signs, errors).ravel()), pa.array(ids)], names=["key", "doc_id"])

    return keys


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no run of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        last = np.logical_and.reduce([c == c[-1] for c in columns])
        start = int(np.argmax(last))  # of the run that may go on in the next batch
        goes_on = held and all(held[-1][k][-1] == batch[k][0] for k in keys)
        if start == 0 and goes_on:
            held.append(batch)
            continue
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
        elif held:
            yield pa.Table.from_batches(held)
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each run of equal keys, and the number of rows."""
    changed = np.zeros(rows.num_rows, bool)
    changed[0] = True
    for k in keys:
        column = rows[k].to_numpy()
        changed[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(changed), rows.num_rows)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the same rows as all links would, at most ``n - 1``.

    ``near(i, others)`` tells which of the other rows link to row ``i``. Every
    row is compared with all rows not reached before.
    """
    unseen = np.arange(n)
    while len(unseen):
        root, unseen = unseen[0], unseen[1:]
        reached = [root]
        while reached and len(unseen):
            hit = near(reached.pop(), unseen)
            for j in unseen[hit]:
                yield root, j
                reached.append(j)
            unseen = unseen[~hit]


CELL = ["key", "low", "high"]


def _close_signatures(errors: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between rows of a cell whose signatures differ in few positions."""

    def close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, CELL):
            ids = rows["doc_id"].to_numpy()
            signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(-1, POSITIONS)
            starts = _starts(rows, CELL)
            sizes = np.diff(starts)
            # Cells whose rows are all close to their first row need no further look.
            first = np.repeat(starts[:-1], sizes)
            close = (signs != signs[first]).sum(1) <= errors
            left, right = [ids[first[close]]], [ids[close]]
            for cell in np.flatnonzero(~np.logical_and.reduceat(close, starts[:-1]) & (sizes > 2)):
                own, own_ids = signs[starts[cell] : starts[cell + 1]], ids[starts[cell] : starts[cell + 1]]
                pairs = list(spanning_links(len(own), lambda i, others, own=own: (own[others] != own[i]).sum(1) <= errors))
                if pairs:
                    a, b = np.array(pairs).T
                    left.append(own_ids[a])
                    right.append(own_ids[b])
            a, b = np.concatenate(left), np.concatenate(right)
            links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    return close_signatures


GROUP = ["component", "low", "high"]


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, GROUP):
            starts = _starts(rows, GROUP)
            ids = rows["doc_id"].to_numpy()
            left, right = [], []
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                texts = rows["text"].slice(start, end - start).combine_chunks()
                sets = [s for words in hashed_words(texts) for s in shingle_sets(words)]
                for a, b in spanning_links(len(sets), _similar(sets, percent)):
                    left.append(ids[start + a])
                    right.append(ids[start + b])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return confirmed


def _similar(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact test of 100 * intersection >= percent * union against many sets at once."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = rows[order]  # rows that hold each shingle, shingle after shingle
    begins = np.searchsorted(codes[order], np.arange(len(values) + 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[ends[i] : ends[i + 1]]
        counts = begins[own + 1] - begins[own]
        at = np.repeat(begins[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[at], minlength=len(sets))[others]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return near


def _cells(rows: DataFrame, blocks: F.Column) -> DataFrame:
    """Deal each group over its blocks and bring every two blocks together once, as ``low`` and ``high``."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        rows.withColumn("blocks", F.ceil(blocks).cast("long"))
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "own", "other")
    )


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more, directly or in a chain.

    ``id_col`` holds integers. Returns one row per input row: ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether that is the row's own). Texts that are null, empty or
    without words have no shingles and stay alone; so do rows without id,
    whose ``component_id`` is null and which are kept. Rows that repeat an id
    are linked through any of their texts. ``percent`` may not be under 80: the
    index finds all pairs from there on.
    """
    if percent < min(ERRORS):
        raise ValueError(f"the signature index covers similarities of {min(ERRORS)} percent and more")
    errors = ERRORS[max(least for least in ERRORS if least <= percent)]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = staged(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_1 long, set_2 long, signature binary"), "sketches"
    )
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = staged(
        linkable.groupBy("set_1", "set_2").agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
        ),
        "distinct_sets",
    )
    keys = sets.select("doc_id", "signature").mapInArrow(_keys(errors), "key long, doc_id long")
    shared = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    cells = _cells(shared, F.col("n") / BLOCK_ROWS).select("doc_id", *CELL)
    compared = cells.join(sets.select("doc_id", "signature"), "doc_id").repartition(*CELL).sortWithinPartitions(*CELL)
    candidates = connected_components(compared.mapInArrow(_close_signatures(errors), "a long, b long"))

    members = candidates.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    groups = _cells(
        members.join(weights, "component").withColumnRenamed("node", "doc_id"), F.col("weight") / BLOCK_SHINGLES
    ).select("doc_id", *GROUP)
    whole = groups.join(texts, "doc_id").repartition(*GROUP).sortWithinPartitions(*GROUP)
    links = connected_components(whole.mapInArrow(_confirm(percent), "a long, b long"))

    named = sets.join(links, F.col("doc_id") == F.col("node"), "left").select(
        F.col("set_1"), F.col("set_2"), F.coalesce("component", "doc_id").alias("component_id")
    )
    grouped = linkable.join(named, ["set_1", "set_2"]).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return grouped.unionByName(alone).select(
        F.col("doc_id").alias(id_col),
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def documents_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group the near-duplicates of the whole ``documents`` table."""
    return near_duplicates(table(spark, tables, "documents"))
