"""Quality rules on compression: text that compresses too well or not at all is rejected.

zstandard's ratio (compressed bytes / bytes) falls with length, as a longer text
gives more to refer back to, so each length band has its own limits. Whole
documents and fixed chunks are both measured: the whole finds one passage
repeated throughout, the chunks find text that is mostly junk between good parts.
"""

from __future__ import annotations

from collections import Counter

import zstandard
from pyspark.sql import DataFrame, functions as F

from tessera.llm.rows import free_name, with_result

#: Bytes up to which a band holds, lowest and highest ratio accepted. Prose keeps
#: well inside: 0.55 to 0.75 at 300 bytes, 0.35 to 0.50 at 10,000. Encoded binary
#: data stays above 0.75 at any length.
BANDS = (
    (512, 0.36, 0.90),
    (1024, 0.33, 0.80),
    (4096, 0.28, 0.74),
    (16384, 0.24, 0.72),
    (65536, 0.20, 0.72),
    (float("inf"), 0.15, 0.72),
)
CHUNK_BYTES = 4096
#: A text fails when more than this share of its whole chunks are out of their band.
MAX_BAD_CHUNKS = 0.5

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

FIELDS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long"""


def in_band(n_bytes: int, ratio: float) -> bool:
    """Whether a text of ``n_bytes`` may compress to ``ratio`` of its size."""
    low, high = next((low, high) for most, low, high in BANDS if n_bytes <= most)
    return low <= ratio <= high


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(texts: list[str]) -> list[list]:
    """The values of ``FIELDS`` for each text. An empty text has no words and fails."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    rows = []
    for text in texts:
        data = text.encode()
        words = data.split()  # bytes split on ASCII white space only
        n = len(words)
        spaces = len(data) - len(data.translate(None, SPACES))
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
        ratio = len(squeeze(data)) / len(data) if data else 0.0
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
        bad = sum(not in_band(CHUNK_BYTES, len(squeeze(c)) / CHUNK_BYTES) for c in chunks)
        kept = not failed and in_band(len(data), ratio) and bad <= MAX_BAD_CHUNKS * len(chunks)
        rows.append(
            (n, len(text) - spaces, symbols, len(lines) - len(set(lines)), repeats, failed, kept, ratio, len(chunks), bad)
        )
    return [list(column) for column in zip(*rows)] or [[] for _ in range(10)]


def judge_quality(df: DataFrame, text: str = "text", result: str = "quality", keep_text: bool = True) -> DataFrame:
    """``df`` with a struct column ``result``: counts, compression ratio and verdict of each text.

    A null text counts as empty. Repeated rows get equal verdicts; the step is narrow.
    """
    return with_result(df, text, result, FIELDS, measure, keep_text)


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes, with the columns of ``df``."""
    name = free_name(df, "quality")
    return judge_quality(df, text, name).where(F.col(name)["kept"]).select(*df.columns)
