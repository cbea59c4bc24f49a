"""Pack tokenized documents into sequences of a fixed capacity, as few as possible.

Only the lengths matter for the plan, and there are no more of those than the
capacity. So the plan is made from the count of pieces by length:

1. Each length leaves a gap. Single lengths, then sums of two and of three, are
   looked up for one that fills it exactly, and the combination is used as
   often as the counts allow.
2. What no combination completes is placed best-fit: longest first, each in the
   tightest gap.

Pieces of equal length are numbered by Spark, and the plan says for each
number which sequence and place it gets. Pieces never meet in one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cinelake.llm.byte_bpe import ROWS, byte_alphabet, split_text
from cinelake.llm.storage import staged, table

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Distinct pieces of text remembered by a worker before it starts anew (some 200 MB).
REMEMBERED = 1_000_000
# Pieces of one length that are numbered together.
NUMBERED = 5_000


class PieceTokenizer:
    """A ``tokenizers`` file of byte-level BPE that encodes each distinct piece of text once."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        # The bare model: texts are split before, and the strings of special tokens are ordinary text.
        self.model = Tokenizer(Tokenizer.from_str(content).model)
        self.letters = dict(enumerate(byte_alphabet()))
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        written = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        found = self.model.encode(written, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces)), "right")
        start = 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self.known[piece] = ids[start:end]
            start = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [split_text(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*split)
        if new:
            self._learn(list(new))
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces))


_loaded: dict[int, PieceTokenizer] = {}


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document and ``end_id``, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Pieces
    of a longer document have ``capacity`` ids, all but the first, which takes
    the rest. Null counts as empty text: its only id is ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    shared, key = docs.sparkSession.sparkContext.broadcast(content), hash(content)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = PieceTokenizer(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, found in enumerate(_loaded[key].encode([t or "" for t in batch["text"].to_pylist()])):
                    found += end
                    n = len(found) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    rows += [row] * (len(cuts) - 1)
                    piece += range(len(cuts) - 1)
                    start += cuts[:-1]
                    length += np.diff(cuts).tolist()
                    ids += [found[4 * a : 4 * b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    kinds = {"piece": IntegerType(), "start": LongType(), "length": LongType(), "ids": BinaryType()}
    schema = StructType([docs.schema["doc_id"], *(StructField(c, kind) for c, kind in kinds.items())])
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def _exact_fill(free: np.ndarray, gap: int, n: int, longest: int) -> tuple[int, ...] | None:
    """``n`` lengths of at most ``longest`` that fill the gap together, the longest first; None if the counts allow none."""
    if n == 1:
        return (gap,) if 0 < gap <= longest and free[gap] else None
    if n == 2:
        high = np.arange(min(longest, gap - 1), (gap - 1) // 2, -1)
        fits = (free[high] > 0) & (free[gap - high] > (high * 2 == gap))
        return (int(high[fits.argmax()]), gap - int(high[fits.argmax()])) if fits.any() else None
    for first in range(min(longest, gap - n + 1), (gap - 1) // n, -1):
        if free[first]:
            free[first] -= 1
            rest = _exact_fill(free, gap - first, n - 1, first)
            free[first] += 1
            if rest:
                return (first, *rest)
    return None


@dataclass
class PackingPlan:
    """Runs of equally long pieces that get places by one rule.

    Pieces ``first`` to ``first + count`` of a length go ``copies`` to a
    sequence, from sequence ``sequence`` and place ``offset`` on.
    """

    capacity: int
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=dict)

    def place(self, length: int, count: int, copies: int, sequence: int, offset: int) -> None:
        first = self.used.get(length, 0)
        self.runs.append((length, first, count, copies, sequence, offset))
        self.used[length] = first + count

    def lookup(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers (from 0) among those of their length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 6)
        at = np.searchsorted(runs[:, 0] << 48 | runs[:, 1], length << 48 | number, "right") - 1
        _, first, _, copies, sequence, offset = runs[at].T
        return sequence + (number - first) // copies, offset + (number - first) % copies * length


def packing_plan(counts: np.ndarray) -> PackingPlan:
    """Places for all pieces, given how many there are of each length (0 to the capacity).

    Sums of two and three lengths can use up short pieces that would have gone
    into more gaps one by one, so the plan with the fewest sequences is taken.
    """
    return min((_plan(counts, most) for most in (3, 2, 1)), key=lambda plan: plan.sequences)


def _plan(counts: np.ndarray, most: int) -> PackingPlan:
    """Exact combinations of a length with up to ``most`` others, then best fit."""
    left, capacity = counts.astype(np.int64), len(counts) - 1
    plan = PackingPlan(capacity)
    plan.sequences = int(left[capacity])
    plan.place(capacity, int(left[capacity]), 1, 0, 0)
    left[capacity] = 0
    for n in range(1, most + 1):
        for longest in range(capacity - 1, 0, -1):
            while left[longest]:
                left[longest] -= 1
                fill = _exact_fill(left, capacity - longest, n, longest)
                left[longest] += 1
                if not fill:
                    break
                lengths, copies = np.unique([longest, *fill], return_counts=True)
                times, offset = int((left[lengths] // copies).min()), 0
                for length, many in zip(lengths.tolist(), copies.tolist(), strict=True):
                    plan.place(length, times * many, many, plan.sequences, offset)
                    left[length] -= times * many
                    offset += length * many
                plan.sequences += times
    _best_fit(plan, left)
    return plan


def _best_fit(plan: PackingPlan, left: np.ndarray) -> None:
    """Place the lengths left, longest first, each in the tightest gap; ``open`` has runs of sequences by gap."""
    open_runs: dict[int, list[tuple[int, int]]] = {}
    for length in range(plan.capacity, 0, -1):
        while left[length]:
            gap = min((g for g in open_runs if g >= length), default=plan.capacity)
            if gap in open_runs:
                sequence, times = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap]
            else:
                sequence, times = plan.sequences, -(-int(left[length]) // (gap // length))
                plan.sequences += times
            copies = min(gap // length, int(left[length]))
            filled = min(times, int(left[length]) // copies)
            plan.place(length, filled * copies, copies, sequence, plan.capacity - gap)
            left[length] -= filled * copies
            for rest, first, n in ((gap - copies * length, sequence, filled), (gap, sequence + filled, times - filled)):
                if n and rest:
                    open_runs.setdefault(rest, []).append((first, n))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    The pieces of a sequence lie end to end from offset 0. ``pieces`` is read
    several times, so it should be a written table. Rows that are equal in every
    column are packed each; columns named like the added ones are replaced; no
    rows give no rows. A length out of range or null is an error.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*kept)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().limit(capacity + 1).collect():  # a row for each length
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece has {length} tokens, not 1 to {capacity}")
        counts[length] = n
    plan = packing_plan(counts)
    groups = ", ".join(f"{n // NUMBERED + 1}L" for n in counts)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*kept), F.expr(f"array({groups})[length]")))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*kept)) - 1
    numbered = dealt.withColumn("_number", within).join(firsts, ["length", "_group"])
    numbered = numbered.select(*kept, (F.col("_first") + F.col("_number")).alias("_number"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = plan.lookup(batch["length"].to_numpy().astype(np.int64), batch["_number"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(f) for f in found], names=[*kept, "sequence_id", "offset"])

    return numbered.mapInArrow(placed, StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long"))


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``sequence_id`` and ``ids``, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))  # a sequence's capacity bounds them
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))


def documents_packing(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; pieces carry a checksum of their ids.

    ``tokenizers`` is the folder of the tokenizer file (default: the
    environment's ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = document_pieces(table(spark, tables, "documents"), path)
    return pack(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
