"""Mix sources to target weights, in fixed-length blocks of words.

The documents of a source are laid end to end and cut into blocks of
``block_words`` words. Each source fills as many slots of the mix as its target
asks for: whole passes over its blocks and, for the rest, the first blocks of
one more pass, the last of them cut to the exact word. Every pass visits the
blocks in its own pseudorandom order, so no block is taken more than once more
than another. Each slot draws its output shard at random, which makes the
counts of sources in a shard multinomial, given the sources' totals. All draws
come from hashes of a seed: reruns agree.

Targets: every source has weight 1, 2, 3, 1, 2, 3, ... in order of its name
(null last) and shares the size of the whole corpus by weight. A target stops
at ``most`` times its source's size; what it leaves goes to the other sources,
by weight again, until none is above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinelake.llm.storage import staged, table

WORD = r"[^\x20\x09-\x0D]+"
# Documents laid out together, and slots generated together.
GROUP = 4096


def scramble(x: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of pairs of numbers."""
    with np.errstate(over="ignore"):
        x = (x ^ key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom order of ``range(size)`` chosen by ``key``.

    A four-round Feistel network permutes the next power of four; places
    beyond ``size`` are sent through it again until they fall inside. An index
    outside the range counts as the last one.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    inside = np.clip(index, 0, np.maximum(size - 1, 0))
    at, out = inside.astype(np.uint64), np.zeros(len(index), np.uint64)
    open_ = np.flatnonzero(size > 0)
    while len(open_):
        x, m, h, k = at[open_], mask[open_], half[open_], key[open_]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (scramble(right + np.uint64(turn << 40), k) & m)
        at[open_] = (left << h) | right
        inside = at[open_] < size[open_].astype(np.uint64)
        out[open_[inside]] = at[open_[inside]]
        open_ = open_[~inside]
    return out.astype(np.int64)


@pandas_udf(LongType())
def permuted_block(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy().astype(np.uint64)))


def source_targets(sized: DataFrame, most: int = 3) -> DataFrame:
    """One row per source: number, rows, size and target, from rows of ``source`` and ``size``.

    Works on one row per source, so the ordering over all sources is small.
    """
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighed = numbered.withColumns({"weight": F.col("source_no") % 3 + 1, "cap": most * F.col("source_size")})
    # In order of cap per weight, sources stop at their caps until the share of those left fits all.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(later))
    capped = F.col("cap") <= F.col("share") * F.col("weight")
    share = F.max(F.when(~capped, F.col("share"))).over(everything)
    return shared.withColumn(
        "target", F.when(capped, F.col("cap").cast("double")).otherwise(share * F.col("weight"))
    ).select("source", "source_no", "n_docs", "source_size", "target")


def lay_out(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each row its source's number and the row's first word in that source.

    Rows are laid in groups of about ``GROUP``, so a source of any size is
    added up group by group and never sorted as one.
    """
    joined = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    groups = F.ceil(F.col("n_docs") / GROUP)
    dealt = joined.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), groups))
    sums = dealt.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "group", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("group_start"))
    within = Window.partitionBy("source_no", "group").orderBy("doc_id", "size")
    placed = dealt.withColumns(
        {
            "place": F.row_number().over(within),
            "inside": F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        }
    ).join(starts, ["source_no", "group"])
    return placed.withColumn("start", F.col("group_start") + F.col("inside")).drop("inside", "group_start")


def draw_slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: ``source_no``, ``block``, words taken from its start, and output ``shard``."""
    size, length = F.col("source_size"), F.lit(block_words)
    wanted = F.floor("target").cast("long")
    plan = targets.where(size > 0).select(
        "source_no",
        F.floor(size / length).alias("full"),
        (size % length).alias("short"),
        F.floor(wanted / size).alias("passes"),
        (wanted % size).alias("rest"),
    )
    plan = plan.withColumn("per_pass", F.col("full") + F.when(F.col("short") > 0, 1).otherwise(0))
    plan = plan.withColumn("slots", F.col("passes") * F.col("per_pass") + F.ceil(F.col("rest") / length))
    groups = plan.where("slots > 0").withColumn("slot_group", F.explode(F.expr(f"sequence(0L, (slots - 1) div {GROUP})")))
    slots = groups.repartition("source_no", "slot_group").withColumn(
        "slot",
        F.explode(F.expr(f"sequence(slot_group * {GROUP}, least((slot_group + 1) * {GROUP}, slots) - 1)")),
    )
    turn, at = F.expr("slot div per_pass"), F.col("slot") % F.col("per_pass")
    placed = slots.withColumns({"turn": turn, "at": at})
    # The short last block of a source closes every pass; the others are shuffled.
    shuffled = permuted_block("at", "full", F.xxhash64(F.lit(seed), "source_no", "turn"))
    left = F.when(F.col("turn") < F.col("passes"), length).otherwise(F.col("rest") - F.col("at") * length)
    return placed.select(
        "source_no",
        F.when(F.col("at") < F.col("full"), shuffled).otherwise(F.col("full")).alias("block"),
        F.least(left, length).alias("words"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source_no", "slot"), F.lit(shards)).alias("shard"),
    )


def mixture_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = 2048,
    shards: int = 64,
    seed: int = 0,
    most: int = 3,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``id_col``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` and ``taken``, one row per input row, repeated rows too.
    Documents without words take no part.
    """
    sized = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document_sizes",
    )
    targets = staged(source_targets(sized, most), "source_targets")
    laid = lay_out(sized, targets)
    blocks = F.expr(f"CASE WHEN size > 0 THEN sequence(start div {block_words}, (start + size - 1) div {block_words}) END")
    parts = laid.withColumn("block", F.explode_outer(blocks))
    first = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    slots = draw_slots(targets, block_words, shards, seed)
    # Blocks outside the mix have no slot and give no words.
    taken = F.greatest(F.least(end, F.coalesce("words", F.lit(0))) - first, F.lit(0))
    return (
        parts.join(slots, ["source_no", "block"], "left")
        .groupBy("source_no", "group", "place")
        .agg(
            F.first("doc_id").alias(id_col),
            F.first("size").alias("size"),
            F.first("source_size").alias("source_size"),
            F.first("target").alias("target"),
            F.coalesce(F.sum(taken), F.lit(0)).alias("taken"),
        )
        .drop("source_no", "group", "place")
    )


def mix_documents(
    docs: DataFrame,
    block_words: int = 2048,
    shards: int = 64,
    seed: int = 0,
    most: int = 3,
) -> DataFrame:
    """The mix itself: the parts of documents that fill its slots, with the input's columns and ``shard``.

    ``docs`` has ``doc_id``, ``text``, ``source`` and any other columns. A
    document that lies in one block comes whole, whitespace included; one that
    crosses a block's edge comes in parts, cut between words. ``n_chars``, if
    there, is set to the part's length; a column named ``shard`` is replaced.
    """
    own = [c for c in docs.columns if c not in ("text", "shard")]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    packed = docs.select("doc_id", "source", size.alias("size"), F.struct(*own).alias("row"), "text")
    targets = staged(source_targets(staged(packed.select("source", "size"), "document_sizes"), most), "source_targets")
    laid = lay_out(packed, targets).where("size > 0").select("source_no", "start", "size", "row", "text")
    parts = cut_at_blocks(laid, block_words)
    slots = draw_slots(targets, block_words, shards, seed)
    taken = F.least("words", F.col("first") + F.col("n_words")) - F.col("first")
    filled = parts.join(slots, ["source_no", "block"]).withColumn("taken", taken).where("taken > 0")
    whole = F.col("taken") == F.col("n_words")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("taken").cast("int")), " ")
    out = filled.select(F.when(whole, F.col("text")).otherwise(cut).alias("text"), "row.*", "shard")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*(c for c in docs.columns if c != "shard"), "shard")


def cut_at_blocks(laid: DataFrame, block_words: int) -> DataFrame:
    """Cut each text where blocks end: adds ``block``, ``first`` (word within the block) and ``n_words``."""
    word = re.compile(WORD)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, places = [], [], []
            for i, (text, start, size) in enumerate(
                zip(batch["text"].to_pylist(), batch["start"].to_pylist(), batch["size"].to_pylist(), strict=True)
            ):
                if start // block_words == (start + size - 1) // block_words:
                    rows.append(i)
                    texts.append(text)
                    places.append((start // block_words, start % block_words, size))
                    continue
                begins = [m.start() for m in word.finditer(text)]
                at = 0
                while at < size:
                    block, first = divmod(start + at, block_words)
                    n = min(block_words - first, size - at)
                    end = begins[at + n] if at + n < size else len(text)
                    rows.append(i)
                    texts.append(text[0 if at == 0 else begins[at] : end])
                    places.append((block, first, n))
                    at += n
            columns = np.array(places, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch["source_no"].take(pa.array(rows, pa.int32())), batch["row"].take(pa.array(rows, pa.int32()))]
                + [pa.array(texts, pa.string())]
                + [pa.array(c) for c in columns],
                names=["source_no", "row", "text", "block", "first", "n_words"],
            )

    fields = {f.name: f for f in laid.schema}
    schema = StructType(
        [fields["source_no"], fields["row"], StructField("text", StringType())]
        + [StructField(c, LongType()) for c in ("block", "first", "n_words")]
    )
    return laid.mapInArrow(parts, schema)


def documents_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the whole ``documents`` table and report what the mix takes of each document."""
    return mixture_report(table(spark, tables, "documents"))
