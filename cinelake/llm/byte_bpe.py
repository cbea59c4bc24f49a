"""Byte-level BPE: texts to token ids and back, over Arrow batches.

The vocabulary is a rank file (base64 token and rank per line). Texts are
split by ``SPLIT_PATTERN``; each distinct piece goes once through the ``tokenizers``
library's BPE model, its bytes written as the byte alphabet's characters, and
is remembered for as long as the task's worker lives. Any two adjacent tokens
whose bytes together are a token may merge, the lowest rank first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cinelake.llm.storage import table

# The split pattern's letters, numbers and white space: for any text, and spelled
# out for texts within Latin-1, where the standard matcher is faster.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"""
ANY = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\p{White_Space}"}
LATIN = {
    "L": r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff",
    "N": r"0-9\xb2\xb3\xb9\xbc-\xbe",
    "S": r"\t-\r \x85\xa0",
}
SPLIT_ANY = regex.compile(SPLIT_PATTERN.format(**ANY))
SPLIT_LATIN = re.compile(SPLIT_PATTERN.format(**LATIN))
RANK_FILE = "byte_bpe_50k.tiktoken"
# Distinct pieces remembered by a worker before it starts anew, and texts handed on together.
REMEMBERED = 400_000
ROWS = 512


def byte_alphabet() -> str:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = iter(range(256, 512))
    return "".join(chr(b) if b in own else chr(next(other)) for b in range(256))


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded each on its own."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT_ANY.findall(text)
    return SPLIT_LATIN.findall(text)


class ByteBpe:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        from tokenizers import Tokenizer, models

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.letters = dict(enumerate(byte_alphabet()))
        written = {token: token.decode("latin-1").translate(self.letters) for token in ranks}
        merges = [
            (written[token[:cut]], written[token[cut:]])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        vocabulary = {written[token]: rank for token, rank in ranks.items()}
        self.model = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
        self.tokens = np.full(max(ranks.values(), default=-1) + 1, b"", object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        written = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        for piece, found in zip(pieces, self.model.encode_batch_fast(written, add_special_tokens=False), strict=True):
            self.pieces[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [split_text(t) for t in texts]
        new = set().union(*split).difference(self.pieces)
        if len(self.pieces) + len(new) > REMEMBERED:
            self.pieces.clear()
            new = set().union(*split)
        self._learn(list(new))
        known = self.pieces
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of token ids; a character split over tokens is whole again once they are joined."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())

    def offsets(self, text: str, ids: bytes) -> np.ndarray:
        """First character of each token; a token that starts inside a character gets that character."""
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        lead = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        return np.cumsum(lead)[starts[: len(ends)]] - 1


_loaded: dict[int, ByteBpe] = {}


def _bpe(shared) -> ByteBpe:
    """The worker's encoder for a broadcast rank file, built once per process."""
    if shared.id not in _loaded:
        _loaded.clear()
        _loaded[shared.id] = ByteBpe(shared.value[1])
    return _loaded[shared.id]


class SharedRanks:
    """A rank file's bytes as every task receives them (a vocabulary is a few MB at most)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.id = hash(content)
        self.broadcast = spark.sparkContext.broadcast((self.id, content))

    @property
    def value(self) -> tuple[int, bytes]:
        return self.broadcast.value


def encode_texts(docs: DataFrame, ranks: SharedRanks, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Replace the text column by ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    With ``offsets`` there is also ``starts``, each token's first character,
    as little-endian 64-bit integers. Null counts as empty text, which has no
    tokens. Columns named like the added ones are replaced.
    """
    added = ["n_tokens", "ids"] + ["starts"] * offsets
    kept = [c for c in docs.columns if c not in (*added, text_col)]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                texts = [t or "" for t in batch[text_col].to_pylist()]
                ids = bpe.encode(texts)
                out = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                if offsets:
                    out.append(pa.array([bpe.offsets(t, i).tobytes() for t, i in zip(texts, ids, strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + out, names=kept + added)

    kinds = {"n_tokens": LongType(), "ids": BinaryType(), "starts": BinaryType()}
    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, kinds[c]) for c in added])
    return docs.select(*kept, text_col).mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, ranks: SharedRanks, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes of each row's ids; null ids give no bytes."""
    kept = [c for c in encoded.columns if c != "decoded"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                texts = pa.array([bpe.decode(i or b"") for i in batch[ids_col].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [texts], names=[*kept, "decoded"])

    schema = StructType([encoded.schema[c] for c in kept] + [StructField("decoded", BinaryType())])
    return encoded.select(*kept).mapInArrow(decoded, schema)


def documents_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; digests of the ids and of the decoded bytes.

    ``tokenizers`` is the folder of the rank file (default: the environment's
    ``TOKENIZER_DIR``).
    """
    ranks = SharedRanks(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
