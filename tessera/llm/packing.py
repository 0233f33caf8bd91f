"""Packing token sequences: documents into as few sequences of fixed length as possible.

Only the number of pieces of each length matters for the plan, and there are no
more lengths than tokens in a sequence. So the driver plans on that small table,
whatever the corpus size, and Spark deals the pieces out by their rank among
pieces of equal length.

The plan builds one sequence at a time from the longest piece left. It looks for
one, two or three pieces that fill the gap exactly; when there are none it adds
the longest piece that fits and looks again. The sequence is then repeated as
often as the numbers of pieces allow, which uses up at least one length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable
from itertools import compress
from pathlib import Path
from struct import pack as pack_numbers
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tessera.llm.rows import with_result
from tessera.sources.tables import written

CAPACITY = 4096
END_ID = 1
#: Bytes of the chunks of text, and of their ids, that a worker remembers; about 800,000 chunks.
REMEMBERED = 1 << 25
#: Marks by a chunk's hash for those met before, a byte each.
MARKS = 1 << 23
#: Texts that are encoded together; a chunk that several of them hold is looked up once.
TEXTS = 1024
#: Words that go to the tokenizer in one call, which takes about a kilobyte for each while it runs.
CALL_WORDS = 8192
#: A comma or full stop that closes a word is a token of its own. A pattern that begins with its sign is found fast.
SINGLE_SIGNS = [(re.compile(rf"{re.escape(s)}(?<=[a-z].)(?=[ \n]|$)"), f" {s}") for s in ",."]
#: Beyond these characters letters may combine, and lower case may depend on what is around.
COMBINING = re.compile("[^\0-\u02ff]")
#: Tokens of equally long pieces that one task ranks; a common length is shared out over as many groups as it fills.
GROUP_TOKENS = 1 << 22


class WordEncoder:
    """Ids of many words from one call, about half the work of one call for each.

    ``mark`` is how the tokens begin, or with ``at_end`` end, that begin or end a word.
    """

    def __init__(self, tokenizer: Tokenizer, glue: str, mark: str, at_end: bool) -> None:
        self.tokenizer, self.glue, self.at_end = tokenizer, glue, at_end
        tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.edge = np.array([t.endswith(mark) if at_end else t.startswith(mark) for t in tokens])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, encoded by itself."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_numbers(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def encode_words(self, texts: list[str]) -> dict[str, bytes]:
        """The same by text; those of letters only are encoded together, up to ``CALL_WORDS`` of them."""
        known: dict[str, bytes] = {}
        for at in range(0, len(texts), CALL_WORDS):
            known.update(self.encode_some(texts[at : at + CALL_WORDS]))
        return known

    def encode_some(self, texts: list[str]) -> dict[str, bytes]:
        """:meth:`encode_words` in one call."""
        lead = 0 if self.glue else 1  # words bring the space before them
        words = [t for t in texts if t[lead:].isalpha() and (self.glue or t[0] == " ")]
        ids = np.array(self.tokenizer.encode_batch_fast([self.glue.join(words)], add_special_tokens=False)[0].ids, "<u4")
        edges = np.flatnonzero(self.edge[ids]) if len(ids) else ids
        if len(edges) != len(words):  # letters that the tokenizer takes for signs
            return dict(zip(texts, self.encode(texts)))
        cuts = [0, *(4 * edges + 4).tolist()] if self.at_end else [*(4 * edges).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        known = {w: data[a:b] for w, a, b in zip(words, cuts, cuts[1:])}
        others = [t for t in texts if t not in known]
        return known | dict(zip(others, self.encode(others)))


class Remembered:
    """Token ids by chunk of text, in Arrow arrays, which take a fifth of a dict's memory.

    With ``again`` a chunk is remembered when it is met again; many of a corpus never are.
    When chunks and ids take ``most`` bytes, those not used since the last time go.
    """

    def __init__(self, again: bool, most: int = REMEMBERED) -> None:
        self.most = most
        self.chunks, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.used = np.zeros(0, bool)
        self.met = np.zeros(MARKS, bool) if again else None

    def __len__(self) -> int:
        return len(self.chunks)

    def keys(self) -> set[str]:
        return set(self.chunks.to_pylist())

    def find(self, chunks: list[str], encode: Callable[[list[str]], list[bytes | None]]) -> list[bytes | None]:
        """The ids of each of ``chunks``, which differ from each other; ``encode`` gives those not remembered."""
        places = pc.index_in(self.chunks, value_set=pa.array(chunks, pa.large_string()))  # a hash table of the few
        now = places.is_valid()
        held = np.full(len(chunks), None, object)
        held[places.filter(now).to_numpy()] = self.ids.filter(now).to_numpy(zero_copy_only=False)
        found = held.tolist()
        new = [i for i, ids in enumerate(found) if ids is None]
        fresh = [chunks[i] for i in new]
        encoded = encode(fresh)
        for i, ids in zip(new, encoded):
            found[i] = ids
        now = now.to_numpy(zero_copy_only=False)
        self.used |= now
        if self.size() > self.most:
            self.keep(self.used)
            if self.size() > self.most // 2:
                self.keep(now[self.used])
            self.used = np.zeros(len(self), bool)
        self.add({c: ids for c, ids in zip(fresh, encoded) if ids is not None})
        return found

    def size(self) -> int:
        return self.chunks.nbytes + self.ids.nbytes

    def keep(self, kept: np.ndarray) -> None:
        """Forgets the chunks that are not marked in ``kept``."""
        self.chunks, self.ids = self.chunks.filter(pa.array(kept)), self.ids.filter(pa.array(kept))
        if self.met is not None:
            self.met[:] = False

    def add(self, fresh: dict[str, bytes]) -> None:
        """Remembers new chunks, with ``again`` those met before."""
        if self.met is not None:
            marks = np.fromiter(map(hash, fresh), np.int64, len(fresh)) % MARKS
            before = self.met[marks].tolist()
            self.met[marks] = True
            fresh = dict(compress(fresh.items(), before))
        self.chunks = pa.concat_arrays([self.chunks, pa.array(list(fresh), pa.large_string())])
        self.ids = pa.concat_arrays([self.ids, pa.array(list(fresh.values()), pa.large_binary())])
        self.used = np.concatenate((self.used, np.zeros(len(fresh), bool)))


def free_unused() -> None:
    """Gives memory that was freed back to the system; allocators would keep much of it while a worker lives."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def join_chunks(texts: list[str], cut: str, find: Callable[[list[str]], list[bytes | None]]) -> list[bytes | None]:
    """What ``find`` gives for the chunks of each text between ``cut``, joined; None where it gives None for one of them.

    ``find`` gets each different chunk of the texts once.
    """
    chunks = pc.split_pattern(pa.array(texts, pa.large_string()), cut)
    words = chunks.values.dictionary_encode()
    found = pa.array(find(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
    at = chunks.offsets.to_numpy()
    gone = np.concatenate(([0], np.cumsum(found.is_null().to_numpy(zero_copy_only=False))))[at]
    _, places, data = found.buffers()
    ends = np.frombuffer(places, np.int64)[at].tolist()
    held = memoryview(data or b"")
    joined = [None if lost else bytes(held[a:b]) for a, b, lost in zip(ends, ends[1:], np.diff(gone).tolist())]
    del chunks, words, found, places, data, held
    free_unused()
    return joined


class ChunkIds:
    """Token ids by chunk between spaces, for tokenizers that drop white space."""

    def __init__(self, model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.encoder = WordEncoder(Tokenizer.from_str(model), " ", "</w>", at_end=True)
        self.encode = self.encoder.encode
        self.known = Remembered(again=True)
        a, b, both, large, sign, signed = self.encode(["it's", "3rd", "it's 3rd\n it's", "IT'S", ",", "it's,"])
        self.by_chunk = both == a + b + a
        self.folds_case = large == a and signed == a + sign

    def find(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk."""
        return self.known.find(chunks, self.learn)

    def learn(self, chunks: list[str]) -> list[bytes]:
        found = self.encoder.encode_words(chunks)
        return [found[c] for c in chunks]

    def spaced(self, text: str) -> str:
        """``text`` with a space wherever it may be cut."""
        if self.folds_case and not COMBINING.search(text):
            text = text.lower()  # the same tokens from fewer different chunks
            for sign, apart in SINGLE_SIGNS:
                text = sign.sub(apart, text)
        return text.replace("\n", " ")

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        return join_chunks([self.spaced(t) for t in texts], " ", self.find) if self.by_chunk else self.encode(texts)


@functools.lru_cache(1)
def chunk_ids(model: str) -> ChunkIds:
    """The tokenizer, kept by the Python worker between tasks."""
    return ChunkIds(model)


def token_pieces(
    df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """The token pieces of every document: ``key, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A document is the ids of its whole text and a closing id; only longer ones than
    ``capacity`` are cut. ``tokenizer`` is the path of a tokenizer's JSON file, read
    once here and sent with the tasks. A null text counts as empty and gives one piece.
    """
    model = Path(tokenizer).read_text()
    end, size = np.array([END_ID], "<u4").tobytes(), 4 * capacity

    def compute(texts: list[str]) -> list[list]:
        out = []
        for ids in chunk_ids(model).ids(texts):
            data = ids + end
            cuts = [data[at : at + size] for at in range(0, len(data), size)]
            out.append(
                [
                    {"piece": i, "start": i * capacity, "length": len(c) // 4, "ids_crc32": zlib.crc32(c)}
                    | ({"ids": np.frombuffer(c, "<i4")} if keep_ids else {})
                    for i, c in enumerate(cuts)
                ]
            )
        return [out]

    piece = "piece: int, start: long, length: long, ids_crc32: long" + ", ids: array<int>" * keep_ids
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    cut = with_result(texts, "text", "r", f"pieces array<struct<{piece}>>", compute, keep_column=False, rows=TEXTS)
    return cut.select(F.col("key").alias(key), F.inline("r.pieces"))


class Plan(NamedTuple):
    """Where ranks of each length go: from rank ``first[i]`` of ``length[i]`` on, to ``offset[i]`` of ``sequence[i]`` and on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of the pieces with these ranks, counted from 0 within their length."""
        order = (self.length << 44) + self.first
        at = np.searchsorted(order, (length << 44) + rank, "right") - 1
        return self.sequence[at] + rank - self.first[at], self.offset[at]


class Stock:
    """Pieces left by length, with the lengths in stock as the bits of a number, so sums are looked up in one go."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = [0] * (capacity + 1)
        self.up = self.down = 0  # bit n, and bit capacity - n, for each length n in stock
        for length, n in counts.items():
            self.add(length, n)

    def add(self, length: int, n: int) -> None:
        """Adds ``n`` pieces, or takes them when negative."""
        before, self.left[length] = self.left[length], self.left[length] + n
        if bool(before) != bool(self.left[length]):
            self.up ^= 1 << length
            self.down ^= 1 << self.capacity - length

    def longest(self, most: int) -> int:
        """The longest length in stock up to ``most``, else 0."""
        return max(0, (self.up & (2 << most) - 1).bit_length() - 1)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths in stock that add up to ``total``, the longer as long as can be."""
        both = self.up & self.down >> self.capacity - total  # bit n when n and total - n are in stock
        if total % 2 == 0 and self.left[total // 2] == 1:
            both &= ~(1 << total // 2)
        high = both.bit_length() - 1
        return (high, total - high) if both > 0 else ()

    def fill(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths in stock that add up to ``gap``, the first as long as can be; else none."""
        if self.left[gap]:
            return (gap,)
        if two := self.pair(gap):
            return two
        high = self.longest(gap - 1)
        while 3 * high >= gap:  # the longest of three is a third at least
            self.add(high, -1)
            two = self.pair(gap - high)
            self.add(high, 1)
            if two:
                return (high, *two)
            high = self.longest(high - 1)
        return ()


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """A plan for ``counts`` pieces of each length."""
    stock, used = Stock(counts, capacity), [0] * (capacity + 1)
    rows: list[tuple[int, int, int, int]] = []
    sequence = 0
    while longest := stock.longest(capacity):
        pieces, gap = [longest], capacity - longest
        stock.add(longest, -1)
        while gap and (fill := stock.fill(gap) or (stock.longest(gap),)) != (0,):
            for length in fill:
                stock.add(length, -1)
                gap -= length
            pieces += fill
        times = 1 + min(stock.left[length] // n for length, n in Counter(pieces).items())
        offset = 0
        for length in pieces:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            stock.add(length, 1 - times)
            offset += length
        sequence += times
    rows.sort()
    return Plan(*(np.array(column, np.int64) for column in (zip(*rows) if rows else ((), (), (), ()))))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without gaps or overlap.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; ``doc_id``, ``piece`` and such, if
    there, make the ranks repeatable. Other columns stay; ``sequence_id`` and ``offset`` are
    replaced. It is read three times: pass a written table. No pieces give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    order = [F.col(f"row.{c}") for c in pieces.columns if c in ("doc_id", "piece", "ids_crc32", "start")] or [F.lit(0)]
    rows = pieces.select(F.struct("*").alias("row"), "length")
    shared = pieces.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in shared.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_packing(counts, capacity)

    full = rows.where(F.col("length") == capacity)  # fills a sequence alone, after those of the plan
    alone = F.monotonically_increasing_id() + F.lit(int(plan.sequence.max(initial=-1)) + 1 + max(counts.values(), default=0))
    full = full.select("row.*", alone.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    groups = [(length, -(-n * length // GROUP_TOKENS)) for length, n in counts.items()]
    groups = pieces.sparkSession.createDataFrame(groups, "length long, groups long")
    dealt = rows.join(F.broadcast(groups), "length")
    dealt = dealt.withColumn("rank_group", F.pmod(F.xxhash64(*order), F.col("groups"))).drop("groups")
    sizes = dealt.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("rank_group")  # a row for each group
    sizes = written(sizes.withColumn("before", F.sum("n").over(before) - F.col("n")), "sizes")
    own = Window.partitionBy("length", "rank_group").orderBy(*order)
    ranked = dealt.join(sizes.drop("n"), ["length", "rank_group"])
    ranked = ranked.select("row", "length", (F.col("before") + F.row_number().over(own) - 1).alias("rank"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, plan.place(length.to_numpy(), rank.to_numpy()))), ["sequence_id", "offset"])

    placed = ranked.select("row", place("length", "rank").alias("at"))  # the rows themselves stay out of Python
    return placed.select("row.*", "at.sequence_id", "at.offset").union(full)


def pack_documents(
    df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Every document of ``df`` tokenized, cut and packed; one row for each piece, with its token ``ids``."""
    pieces = token_pieces(df, tokenizer, key, text, capacity, keep_ids=True).withColumnRenamed(key, "doc_id")
    return pack(written(pieces, "pieces"), capacity).withColumnRenamed("doc_id", key)
