"""Token ids as binary files: documents in order of their keys, packed in blocks with a patched frame of reference.

A file holds whole documents: their keys and lengths, the place of each block, and the
blocks. A block keeps its smallest id and packs the distances from it at the width that
fits most of them; what lies beyond goes to a list of exceptions. Any range of ids can
so be read by unpacking only the blocks that it touches.

All numbers are little-endian. A file is laid out as follows and ends with a line feed::

    magic (4 bytes), documents (u4), part (u4), blocks (u4), start of the file's ids within its part (u8), ids (u8)
    for each document: key (i8); 1 if the key is null (u1); ids up to its end (u8)
    for each block, and for the end: its place after these tables (u8)
    for each block: smallest id (u4), exceptions (u2), width (u1), packed distances,
        exceptions' places (u2 each), their bits beyond the width (u4 each)

Parts are ranges of keys, numbered in order.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tessera.llm.packing import TEXTS, Remembered, WordEncoder, join_chunks
from tessera.llm.rows import ROWS
from tessera.sources.tables import written

MAGIC = b"tkn1"
HEADER = np.dtype([("magic", "S4"), ("docs", "<u4"), ("part", "<u4"), ("blocks", "<u4"), ("start", "<u8"), ("ids", "<u8")])
BLOCK_HEAD = np.dtype([("low", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
#: Ids of one block.
BLOCK = 1024
#: Ids that are packed together; unpacked bits take 32 bytes for each.
PACKED = 256 * BLOCK
#: Share of a block's ids that its width must fit, in percent.
FITTING = 90
#: Ids from which a file is closed; it holds more only when its last document is longer.
FILE_IDS = 1 << 22
END_ID = 0
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: The tokenizer always cuts between a letter and a sign or digit.
CUT = re.compile(rf"(?<=[{LATIN}])(?=[!-@\[-`{{-~])")


class WordIds:
    """Token ids by chunk, for tokenizers that cut before every single space and around every single line feed; a chunk is tokenized once."""

    def __init__(self, model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        tokenizer = Tokenizer.from_str(model)
        tokenizer.encode_special_tokens = True  # their names in a text are text
        self.encoder = WordEncoder(tokenizer, "", "Ġ", at_end=False)
        self.encode = self.encoder.encode
        self.known = Remembered(again=False)
        *parts, whole = self.encode(["it", "'s", " 3rd", " a", ",", "\n", "B", "2,", "it's 3rd a,\nB2,"])
        self.by_chunk = whole == b"".join(parts)

    def find(self, chunks: list[str]) -> list[bytes | None]:
        """The ids of each chunk, or None where they depend on the chunks beside it."""
        return self.known.find(chunks, self.learn)

    def learn(self, chunks: list[str]) -> list[bytes | None]:
        """The ids of ``chunks``, but for those where white space beside another changes the tokenizer's cuts."""
        words = [c for c in chunks if c[1:].isalpha() and (c[0] == " " or c[0].isalpha())]
        others = set(chunks).difference(words)
        cuts = {c: CUT.split(c) for c in others if c == "\n" or c.lstrip(" ")[:1].strip() and c[:2] != "  " and c[-1].strip()}
        found = self.encoder.encode_words([*words, *{p for cut in cuts.values() for p in cut}.difference(words)])
        whole = {c: b"".join([found[p] for p in cut]) for c, cut in cuts.items()}
        return [whole[c] if c in whole else found[c] if c not in others else None for c in chunks]

    def all_ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_chunk:
            return self.encode(texts)
        cut = ["" if "\0" in t else t.replace("\n", "\0\n\0").replace(" ", "\0 ") for t in texts]
        found = join_chunks(cut, "\0", self.find)
        return [self.encode([t])[0] if f is None else f for t, f in zip(texts, found)]

    def ids(self, text: str) -> bytes:
        """The same of one text."""
        return self.all_ids([text])[0]


@functools.lru_cache(1)
def word_ids(model: str) -> WordIds:
    """The tokenizer, kept by the Python worker between tasks."""
    return WordIds(model)


def cell(width: int) -> np.dtype:
    """The smallest type that holds ``width`` bits; half of them make half the work."""
    return np.dtype("u1" if width <= 8 else "<u2" if width <= 16 else "<u4")


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, row by row without gaps."""
    kind = cell(width)
    bits = np.unpackbits(values.astype(kind).reshape(-1).view(np.uint8), bitorder="little")
    kept = bits.reshape(-1, 8 * kind.itemsize)[:, :width]
    return np.packbits(kept.reshape(-1), bitorder="little").reshape(len(values), -1)


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """The rows of ``BLOCK`` values that :func:`pack_bits` packed at ``width``."""
    kind = cell(width)
    bits = np.zeros((len(packed) * BLOCK, 8 * kind.itemsize), np.uint8)
    bits[:, :width] = np.unpackbits(packed.reshape(-1), bitorder="little").reshape(-1, width) if width else 0
    return np.packbits(bits.reshape(-1), bitorder="little").view(kind).reshape(-1, BLOCK)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK`` ids each; the last is filled up with its last id."""
    return [block for at in range(0, len(ids), PACKED) for block in pack_some(ids[at : at + PACKED])]


def pack_some(ids: np.ndarray) -> list[bytes]:
    """:func:`pack_blocks` for ids that are packed together."""
    rows = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    low = rows.min(1)
    far = rows - low[:, None]
    at = BLOCK * FITTING // 100
    widths = np.frexp(np.partition(far, at, axis=1)[:, at])[1]  # bits of the value at the percentile
    blocks: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        some = np.flatnonzero(widths == width)
        packed = pack_bits(far[some], width)
        beyond = far[some] >> np.uint32(width) if width < 32 else np.zeros_like(far[some])
        for i, block in enumerate(some.tolist()):
            places = np.flatnonzero(beyond[i])
            head = np.array((low[block], len(places), width), BLOCK_HEAD).tobytes()
            blocks[block] = b"".join(
                (head, packed[i].tobytes(), places.astype("<u2").tobytes(), beyond[i, places].astype("<u4").tobytes())
            )
    return blocks


def unpack_blocks(data: memoryview, starts: np.ndarray) -> np.ndarray:
    """All ids of the blocks that begin at ``starts``."""
    out = np.empty((len(starts), BLOCK), np.uint32)
    heads = [np.frombuffer(data, BLOCK_HEAD, 1, at)[0] for at in starts.tolist()]
    widths = np.array([h["width"] for h in heads], int)
    for width in np.unique(widths).tolist():
        size = BLOCK * width // 8
        for some in np.array_split(same := np.flatnonzero(widths == width), -(-len(same) // 256)):
            bodies = [np.frombuffer(data, np.uint8, size, starts[i] + BLOCK_HEAD.itemsize) for i in some]
            out[some] = unpack_bits(np.stack(bodies), width)
    for i, head in enumerate(heads):
        if n := int(head["exceptions"]):
            at = int(starts[i]) + BLOCK_HEAD.itemsize + BLOCK * int(head["width"]) // 8
            places, beyond = np.frombuffer(data, "<u2", n, at), np.frombuffer(data, "<u4", n, at + 2 * n)
            out[i, places] |= beyond << np.uint32(head["width"])
        out[i] += head["low"]
    return out.reshape(-1)


def file_bytes(keys: list[int | None], lengths: list[int], ids: np.ndarray, part: int = 0, start: int = 0) -> bytes:
    """A file's content, without the line feed."""
    blocks = pack_blocks(ids)
    return b"".join(
        (
            np.array((MAGIC, len(keys), part, len(blocks), start, len(ids)), HEADER).tobytes(),
            np.array([k or 0 for k in keys], "<i8").tobytes(),
            np.array([k is None for k in keys], "u1").tobytes(),
            np.cumsum(lengths, dtype="<u8").tobytes(),
            np.array([0, *accumulate(map(len, blocks))], "<u8").tobytes(),
            *blocks,
        )
    )


class TokenFile(NamedTuple):
    """A file's tables, and its blocks still packed."""

    part: int
    start: int
    keys: list[int | None]
    ends: np.ndarray
    places: np.ndarray
    blocks: memoryview

    @classmethod
    def open(cls, content: bytes) -> TokenFile:
        """Raises ValueError when ``content`` is of another format."""
        if content[:4] != MAGIC:
            raise ValueError("not a token file")
        head = np.frombuffer(content, HEADER, 1)[0]
        n, at = int(head["docs"]), HEADER.itemsize
        keys, null = np.frombuffer(content, "<i8", n, at), np.frombuffer(content, "u1", n, at + 8 * n)
        ends = np.frombuffer(content, "<u8", n, at + 9 * n).astype(np.int64)
        places = np.frombuffer(content, "<u8", int(head["blocks"]) + 1, at + 17 * n).astype(np.int64)
        names = [None if gone else k for k, gone in zip(keys.tolist(), null.tolist())]
        rest = memoryview(content)[at + 17 * n + 8 * len(places) :]
        return cls(int(head["part"]), int(head["start"]), names, ends, places, rest)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``, counted within the file; only their blocks are unpacked."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first = start // BLOCK
        found = unpack_blocks(self.blocks, self.places[first : -(-end // BLOCK)])
        return found[start - first * BLOCK : end - first * BLOCK]


def write_tokens(
    df: DataFrame,
    path: str,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    file_ids: int = FILE_IDS,
) -> None:
    """Writes the token ids of every document of ``df`` to new files in the folder ``path``.

    Documents go in ascending order of ``key``, an integer, nulls first; those of equal key in the
    order of a hash of their text. Each is its whole text's ids and ``end_id``; a null text counts
    as empty. ``tokenizer`` is the path of a tokenizer's JSON file, read here and sent with the tasks.
    """
    model = Path(tokenizer).read_text()
    end = np.array([end_id], "<u4").tobytes()
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    ordered = rows.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash")

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        ids = word_ids(model).all_ids
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for k, found in zip(batch.column("key").to_pylist(), ids(texts)):
                yield k, found + end

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        keys, held, size, start = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            content = file_bytes(keys, [len(h) // 4 for h in held], np.frombuffer(b"".join(held), "<u4"), part, start)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for k, ids in tokenized(batches):
            keys.append(k)
            held.append(ids)
            size += len(ids) // 4
            if size >= file_ids:
                yield closed()
                keys, held, size, start = [], [], 0, start + size
        if keys:
            yield closed()

    content = ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
    content.write.option("maxRecordsPerFile", 1).text(path)  # writes a string's bytes as they are


def read_tokens(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents in the files of the folder ``path``: ``doc_id, start, n_tokens, ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before. A folder of no documents gives no rows.
    """
    fields = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_py() for b in batches for c in b.column("content")):
            if not content.strip():
                continue  # what an empty table leaves
            file = TokenFile.open(content)
            starts = np.concatenate(([0], file.ends[:-1])).astype(np.int64)
            for at in range(0, len(starts), ROWS):
                begins, ends = starts[at : at + ROWS].tolist(), file.ends[at : at + ROWS].tolist()
                ids = file.ids(begins[0], ends[-1])
                cut = [ids[a - begins[0] : b - begins[0]] for a, b in zip(begins, ends)]
                columns = [
                    pa.array([file.part] * len(cut), pa.int32()),
                    pa.array(file.keys[at : at + ROWS], pa.int64()),
                    pa.array([file.start + a for a in begins], pa.int64()),
                    pa.array([len(c) for c in cut], pa.int64()),
                    pa.array([zlib.crc32(c.tobytes()) for c in cut], pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([c.view(np.int32) for c in cut], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])

    content = spark.read.format("binaryFile").load(path).select("content")
    found = written(content.mapInArrow(documents, fields), "documents")
    sizes = found.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("n")).orderBy("part").collect()
    before = dict(zip((r.part for r in sizes), accumulate((r.n for r in sizes), initial=0)))  # a number for each part
    starts = spark.createDataFrame(list(before.items()), "part int, before long")
    joined = found.join(F.broadcast(starts), "part")
    return joined.withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
