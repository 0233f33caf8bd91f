"""SentencePiece encoding and decoding, with merges skipped at random but repeatably.

Byte-pair encoding joins neighbouring pieces, best merge first, from an agenda of
candidates. Here a keyed hash decides for each candidate whether it is skipped, so
a word is cut in other ways from place to place, and every way decodes to the same
text. With no dropout the ids are the model's usual ones.
"""

from __future__ import annotations

import functools
import re
import sys
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tessera.llm.rows import with_result

SEED = 7
DROPOUT = 0.1
#: Letters of most Latin alphabets.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: Characters up to which chunks are merged side by side.
SHORT = 32
#: The agenda's value for neighbours that have no merge, or whose merge was skipped.
NEVER = 0xFFFFFFFF
#: Constants of the hash that skips candidates: it mixes the key, the turn and the merge's rank.
TURN, MIX, REMIX = 0x85EBCA77, 0x9E3779B1, 0x85EBCA6B
#: Chunks merged side by side at a time.
ROWS = 8192
#: Chunks that a worker remembers as cut without dropout, and as many from before; about 200 MB.
REMEMBERED = 480_000


def place_keys(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash key for each chunk, from its text's key and its place in the text, so that equal chunks are cut independently."""
    mixed = keys ^ (places.astype(np.uint32) + np.uint32(1)) * np.uint32(MIX)
    for factor in (REMIX, 0xC2B2AE35):
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(factor)
    return mixed ^ mixed >> np.uint32(16)


def code_points(chunks: list[str]) -> np.ndarray:
    """The code points of all ``chunks``, one after the other."""
    return np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), "<u4")


class MergeModel:
    """The merges of a byte-pair SentencePiece model with byte fallback.

    Pieces are held as the text they stand for, so a space is a space and the
    meta symbol U+2581 in a text, which the model can't tell from a space, goes to
    bytes and comes back as itself.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        text_of = [b""] * size
        self.piece: dict[str, int] = {}
        self.byte = [0] * 256
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                text_of[i] = bytes([int(piece[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.piece[piece.replace("▁", " ")] = i
                text_of[i] = piece.replace("▁", " ").encode()
        self.spelt = np.frombuffer(b"".join(text_of), np.uint8)
        self.sizes = np.array([len(t) for t in text_of])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.order = {text: -int(processor.get_score(i)) for text, i in self.piece.items()}
        # No piece goes on after a space that follows other characters, and few models have pieces that go
        # past a line end or from a letter to a comma or full stop. Where no piece can stand, a text is cut.
        plain = not any(re.search(rf"\n|{LETTER}[,.]", p) for p in self.piece)
        self.chunks = re.compile(rf" *(?:{LETTER}+(?=[,.])|[^ \n]+)| +|\n+" if plain else " *[^ ]+| +")
        # Every way to merge two pieces into one, with that one and its rank, by the pair's number.
        self.none = size  # stands for no piece
        self.letter = np.full(sys.maxunicode + 1, size, np.int32)  # the piece of each character
        for text, i in self.piece.items():
            if len(text) == 1:
                self.letter[ord(text)] = i
        pairs = {}
        for text, i in self.piece.items():
            for cut in range(1, len(text)):
                left, right = self.piece.get(text[:cut]), self.piece.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left << 16 | right] = self.order[text], i
        self.pairs = np.array([*sorted(pairs), 0xFFFFFFFF], np.uint32)
        self.pair_ranks = np.array([*(pairs[p][0] for p in sorted(pairs)), NEVER], np.uint32)
        self.pair_pieces = np.array([*(pairs[p][1] for p in sorted(pairs)), size], np.int64)
        # The chunks met lately, and those met before: what is still in use moves on.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def spell(self, parts: list[str]) -> bytes:
        """Little-endian 32-bit ids of merged ``parts``; a character without a piece is spelt in bytes."""
        ids = ([self.piece[p]] if p in self.piece else [self.byte[b] for b in p.encode()] for p in parts)
        return array("i", chain.from_iterable(ids)).tobytes()

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of pieces among ``pairs``; the last place, of no pair, when they have no merge."""
        pair = (left << 16 | right).astype(np.uint32)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def merge_short(self, chunks: list[str], key: int | np.ndarray, limit: int) -> list[bytes]:
        """The ids of many chunks of up to ``SHORT`` characters, merged side by side.

        Each chunk is a row, and its agenda the row of ranks at its pieces. A round takes
        the best candidate of every row, skips it when its hash under ``key`` is below
        ``limit`` (of 2^32), and else joins the piece with the next one of its row.
        ``key`` is one for all chunks or an array with one for each.
        """
        width, size = max(map(len, chunks)), len(chunks)
        # Two more columns, for what comes after the last piece and before the first.
        ids = np.full((size, width + 2), self.none, np.int64)
        lengths = np.fromiter(map(len, chunks), np.int64, size)
        ids[:, :width][np.arange(width) < lengths[:, None]] = self.letter[code_points(chunks)]
        after = np.tile(np.arange(1, width + 3), (size, 1))
        before = np.tile(np.arange(-1, width + 1), (size, 1))
        before[:, 0] = width + 1
        found = np.full((size, width + 2), len(self.pairs) - 1)
        found[:, : width - 1] = self.find_pairs(ids[:, : width - 1], ids[:, 1:width])
        agenda = self.pair_ranks[found]
        rows, turn = np.arange(size), np.full(size, key, np.uint32)
        while len(rows):
            at = agenda[rows].argmin(1)
            best = agenda[rows, at]
            some = best != NEVER
            rows, at, best = rows[some], at[some], best[some]
            turn = turn[some] + np.uint32(TURN)
            mixed = (best ^ turn) * np.uint32(MIX)
            skipped = (mixed ^ mixed >> np.uint32(15)) * np.uint32(REMIX) < limit
            agenda[rows[skipped], at[skipped]] = NEVER
            r, at = rows[~skipped], at[~skipped]
            gone = after[r, at]
            merged = self.pair_pieces[found[r, at]]
            right, left = after[r, gone], before[r, at]
            ids[r, at], ids[r, gone], agenda[r, gone] = merged, -1, NEVER
            after[r, at], before[r, right] = right, at
            found[r, at] = self.find_pairs(merged, ids[r, right])
            found[r, left] = self.find_pairs(ids[r, left], merged)
            agenda[r, at], agenda[r, left] = self.pair_ranks[found[r, at]], self.pair_ranks[found[r, left]]
        left = (ids >= 0) & (ids != self.none)
        ends = (4 * np.cumsum(left.sum(1))).tolist()
        data = ids[left].astype("<i4").tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def merge_long(self, parts: list[str], key: int, limit: int) -> list[str]:
        """The merged parts of one chunk of any length, by the rules of :meth:`merge_short`, with a heap as the agenda."""
        order, size = self.order, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(order[p], i, p) for i in range(size - 1) if (p := parts[i] + parts[i + 1]) in order]
        heapify(agenda)
        turn = key
        while agenda:
            best, left, merged = heappop(agenda)
            right = after[left]
            if not parts[left] or right >= size or parts[left] + parts[right] != merged:
                continue  # one side has been merged since
            turn += TURN
            mixed = (best ^ turn) * MIX & 0xFFFFFFFF
            if (mixed ^ mixed >> 15) * REMIX & 0xFFFFFFFF < limit:
                continue
            parts[left], parts[right] = merged, ""
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (p := merged + parts[right]) in order:
                    heappush(agenda, (order[p], left, p))
            if (other := before[left]) >= 0 and (p := parts[other] + merged) in order:
                heappush(agenda, (order[p], other, p))
        return [p for p in parts if p]

    def merge(self, chunks: list[str], keys: np.ndarray, limit: int) -> list[bytes]:
        """The ids of each chunk, with merges skipped under its own key."""
        out = [b""] * len(chunks)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        spelt = np.flatnonzero(self.letter[code_points(chunks)] == self.none)  # characters without a piece
        sizes[np.searchsorted(np.cumsum(sizes), spelt, "right")] = SHORT + 1
        order = np.argsort(sizes, kind="stable")  # chunks of like length make narrow tables
        short = order[: np.searchsorted(sizes[order], SHORT, "right")]
        for some in (short[i : i + ROWS] for i in range(0, len(short), ROWS)):
            for i, ids in zip(some.tolist(), self.merge_short([chunks[i] for i in some.tolist()], keys[some], limit)):
                out[i] = ids
        for i in order[len(short) :].tolist():
            out[i] = self.spell(self.merge_long(list(chunks[i]), int(keys[i]), limit))
        return out

    def plain(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk with no merge skipped; each chunk is merged once."""
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        new = set(chunks).difference(self.known)
        self.known.update((c, self.before[c]) for c in new if c in self.before)
        first = list(new.difference(self.before))
        self.known.update(zip(first, self.merge(first, np.zeros(len(first), np.uint32), 0)))
        return list(map(self.known.__getitem__, chunks))

    def encode(self, texts: list[str], keys: list[int], dropout: float = 0.0) -> list[bytes]:
        """Little-endian 32-bit ids of each text, with merges skipped under its key and each chunk's place.

        Like the model, it puts a space in front of a text. An empty text has no ids.
        """
        chunked = [self.chunks.findall(" " + text) if text else [] for text in texts]
        chunks, sizes = list(chain.from_iterable(chunked)), [len(c) for c in chunked]
        if dropout:
            ends = np.cumsum(sizes)
            place = np.arange(len(chunks)) - np.repeat(ends - sizes, sizes)
            found = self.merge(chunks, place_keys(np.repeat(np.array(keys, np.uint32), sizes), place), int(dropout * (1 << 32)))
        else:
            found = self.plain(chunks)
        rest = iter(found)
        return [b"".join(islice(rest, n)) for n in sizes]

    def decode(self, rows: pa.ListArray) -> list[str]:
        """The text of each row of ids, without the space put in front; null counts as no ids."""
        ids = rows.flatten().to_numpy()
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        # Each piece's bytes are copied from its place in `spelt` to its place in the text.
        data = self.spelt[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()
        cuts = np.concatenate(([0], ends))[np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])].tolist()
        return [data[start + 1 : end].decode() for start, end in zip(cuts, cuts[1:])]


@functools.lru_cache(4)
def merge_model(model: bytes) -> MergeModel:
    """The model, kept by the Python worker between tasks."""
    return MergeModel(model)


def encode_pieces(
    df: DataFrame,
    model: str,
    text: str = "text",
    result: str = "pieces",
    dropout: float = DROPOUT,
    seed: int = SEED,
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with a struct column ``result`` holding the ``ids`` of each text.

    ``model`` is the path of the SentencePiece model, read once here. Equal texts get
    equal ids. A null or empty text has no ids.
    """
    data = Path(model).read_bytes()

    def compute(texts: list[str]) -> list[pa.Array]:
        found = merge_model(data).encode(texts, [crc32(t.encode(), seed) for t in texts], dropout)
        ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))]

    return with_result(df, text, result, "ids array<int>", compute, keep_text)


def decode_pieces(df: DataFrame, model: str, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """``df`` with a struct column ``result`` holding the ``text`` that the array column ``ids`` stands for."""
    data = Path(model).read_bytes()

    def compute(rows: pa.ListArray) -> list[list]:
        return [merge_model(data).decode(rows)]

    return with_result(df, ids, result, "text string", compute, as_arrow=True)
