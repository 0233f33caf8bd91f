"""Piece encoding, packing, URL filter and importance resampling."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.html import extract_text
from tessera.llm.importance import keep_selected, kth_largest, resample
from tessera.llm.licenses import scan_licenses
from tessera.llm.packing import CALL_WORDS, ChunkIds, join_chunks, pack, pack_documents, plan_packing, token_pieces
from tessera.llm.pieces import MergeModel, decode_pieces, encode_pieces
from tessera.llm.quality import judge_quality
from tessera.llm.secrets import scan_secrets
from tessera.llm.urls import judge_urls

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "The quick brown fox, it's said, jumps over 12 lazy dogs.",
    "  two  spaces\tand\n\nlines   ",
    "Größe ça ñandú 日本語のテキスト 🙂 \u0301 J\u030c ΑΣ",
    "x" * 300 + " " + "ab" * 200,
    " ",
    "\n",
    "",
    None,
    "\x1c\x85 odd\u2028spaces, a), \"b\". c... <|endoftext|>",
]


def test_pieces_without_dropout_are_the_models_own(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    got = {r.id: r.ids for r in encode_pieces(df, PIECES, dropout=0.0).select("id", "pieces.ids").collect()}
    own = SentencePieceProcessor(model_file=PIECES)
    assert got == {i: own.encode(t or "") for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("limit", [0, 1 << 28, 1 << 31])
def test_merging_side_by_side_equals_merging_one_by_one(limit):
    random.seed(6)
    with open(PIECES, "rb") as file:
        model = MergeModel(file.read())
    parts = ["the", "re", "ing", "an", "é", "aa", ",", " ", "tion", "x", "ou", "1"]
    chunks = ["".join(random.choices(parts, k=random.randint(1, 9)))[:32] for _ in range(3000)]
    one_by_one = [model.spell(model.merge_long(list(c), 99, limit)) for c in chunks]
    assert model.merge_short(chunks, 99, limit) == one_by_one


def test_pieces_with_dropout_vary_and_decode_to_the_text(spark):
    texts = [*TEXTS, "a meta symbol \u2581 stays", *(f"the quick brown foxes number {i}" for i in range(40))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    encoded = encode_pieces(df, PIECES, dropout=0.3).select("id", "text", "pieces.ids")
    rows = decode_pieces(encoded, PIECES).select("id", "ids", "decoded.text").collect()
    assert {r.id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    starts = {tuple(r.ids[:5]) for r in rows if r.text.startswith("the quick brown foxes")}
    assert len(starts) > 1
    again = encode_pieces(df, PIECES, dropout=0.3).select("id", "pieces.ids").collect()
    assert {r.id: r.ids for r in again} == {r.id: r.ids for r in rows}


def test_each_occurrence_of_a_word_is_cut_on_its_own():
    with open(PIECES, "rb") as file:
        model = MergeModel(file.read())
    places = 4000
    ids = np.frombuffer(model.encode(["meadow " * places], [5], 0.1)[0], "<i4").tolist()
    words: list[list[int]] = []
    for i in ids:
        piece = model.spelt[model.starts[i] : model.starts[i] + model.sizes[i]].tobytes()
        if piece.startswith(b" "):
            words.append([])
        words[-1].append(i)
    ways = {tuple(w) for w in words[:places]}
    assert len(ways) > 4
    again = sum(a == b for a, b in zip(words, words[1:])) / places
    shares = [sum(tuple(w) == way for w in words[:places]) / places for way in ways]
    assert abs(again - sum(s * s for s in shares)) < 0.05  # neighbours are alike no more often than by chance


def test_each_different_chunk_is_looked_up_once():
    asked = []

    def find(chunks):
        asked.extend(chunks)
        return [None if c == "?" else c.upper().encode() for c in chunks]

    assert join_chunks(["a b a", "", "b ?", "é"], " ", find) == [b"ABA", b"", None, "É".encode()]
    assert sorted(asked) == ["", "?", "a", "b", "é"]
    assert join_chunks([], " ", find) == []


def test_token_pieces_are_the_tokenizers_ids(spark):
    texts = [*TEXTS, "word, " * 50]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own, want = Tokenizer.from_file(WORDS), {}
    for i, t in enumerate(texts):
        ids = own.encode(t or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 32):
            part = ids[at : at + 32]
            want[i, at // 32] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), part)
    rows = token_pieces(df, WORDS, capacity=32, keep_ids=True).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in rows} == want


def check_packed(rows, capacity: int) -> int:
    """Sequences used; each must be filled from 0 without gaps."""
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_packing_places_every_piece_once(spark):
    random.seed(1)
    lengths = [min(64, int(random.paretovariate(0.8) * 4)) for _ in range(3000)] + [40] * 1500
    df = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = pack(df, 64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    # 24 or less go with a 40, so the pieces over 32 and the sum of all bound the number of sequences.
    least = max(math.ceil(sum(lengths) / 64), sum(n > 32 for n in lengths))
    assert check_packed(rows, 64) <= 1.02 * least
    assert pack(df.where("false"), 64).count() == 0
    plan = pack(df, 64)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan  # pieces carry their token ids, which Python doesn't need to place them


def test_exact_fills_come_first():
    plan = plan_packing({7: 2, 3: 2, 5: 1, 4: 1, 1: 1}, 10)
    assert int(plan.sequence.max()) + 1 == 3
    assert len(plan_packing({}, 10).length) == 0


def test_packed_documents_may_repeat_and_be_null(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "c " * 100)], "doc_id long, text string")
    rows = pack_documents(df, WORDS, capacity=16).collect()
    assert check_packed(rows, 16) == 7
    assert sorted(r.length for r in rows) == [1, 3, 3, 5, *[16] * 6]


def test_packed_sequences_hold_the_tokens(spark):
    texts = ["a b", "the river, and its meadow", "c " * 40]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), WORDS, "id", capacity=16).collect()
    own, got = Tokenizer.from_file(WORDS), {i: [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert len(r.ids) == r.length
        got[r.id] += r.ids
    assert got == {i: own.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_the_longest_rule_decides(spark):
    rules = {"org/": "allow", "a.org/es/": "block", "a.org/es/x": "allow", "com/p": "allow"}
    want = {
        "https://A.org/es/page?x=/es/x": ("a.org", "/es/page", "a.org/es/", "block"),
        "http://sub.a.org/es/xy#f": ("sub.a.org", "/es/xy", "a.org/es/x", "allow"),
        "http://ba.org/es/x": ("ba.org", "/es/x", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://b.com/page": ("b.com", "/page", "com/p", "allow"),
        "http://b.com/q://c.org/": ("b.com", "/q://c.org/", None, "block"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in want] + [("http://org/", 2)], "url string, hit int")
    blocked = spark.createDataFrame([("http://b.com/page",), ("b.com/q://c.org",), (None,), ("",)], "url string")
    rows = judge_urls(pages, rules, blocked).collect()
    assert len(rows) == len(want) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == want[r.url]
    assert judge_urls(pages, {}, blocked.where("false")).where("rule is not null or listed").count() == 0
    assert judge_urls(pages.where("false"), rules, blocked).collect() == []


def test_a_blocked_url_is_found_whole_and_in_any_spelling(spark):
    blocked = ["http://a.com/en/907", "b.com/x%7ey?q=1#top", "https://c.com/%C3%A9%2f/", "d.com"]
    same = """https://A.com:443/en/907 http://me@a.com./en/907/#x http://a.com:80/%65n/907 https://b.com/x~y?q=1
    http://c.com/%c3%a9%2F http://d.com/ http://d.com:""".split()
    other = """http://a.com/en/9071 http://a.com/en/90 http://a.com:8080/en/907 http://sub.a.com/en/907 http://a.com/en/907?x=1
    http://b.com/x~y http://c.com/%C3%A9/ http://d.com/? http://d.com/%zz a.com/en/907""".split()
    many = [f"http://e{i}.com/{i}" for i in range(500)]
    pages = spark.createDataFrame([(u,) for u in [*same, *other, *many[:50], *(m + "0" for m in many)]], "url string")
    listed = spark.createDataFrame([(u,) for u in [*blocked, *many]], "entry string")
    got = {r.url for r in judge_urls(pages, {}, listed).where("listed and verdict = 'block'").collect()}
    assert got == {*same, *many[:50]} | {m + "0" for m in many}.intersection(many) | {"http://d.com/?"}


def made_up_documents(n: int) -> list:
    random.seed(9)
    good = "the a river town house garden light morning people walked along under old stone bridge with their".split()
    rows = []
    for i in range(n):
        words = random.choices(good, k=random.randint(5, 120))
        rows.append((i, " ".join(words) if i % 4 else "$$$ ".join(words)))
    return rows


def test_selection_keeps_held_out_good_texts(spark):
    rows = made_up_documents(800)
    df = spark.createDataFrame([*rows, (900, None), (None, rows[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 800, 3)] + [(None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in resample(df, labels).collect()}
    held_out = [i for i in range(800) if i % 3]
    assert sum(i in kept for i in held_out if i % 4) >= 0.99 * sum(1 for i in held_out if i % 4)
    assert sum(i in kept for i in held_out if i % 4 == 0) <= 0.05 * sum(1 for i in held_out if i % 4 == 0)
    selected = keep_selected(df.withColumn("good", F.lit(1)), labels)
    assert selected.columns == ["doc_id", "text", "good"]
    assert {r.doc_id for r in selected.collect()} == kept
    assert resample(df, labels.where("false")).count() == 802
    assert resample(df.where("false"), labels).count() == 0


@pytest.mark.parametrize("k", [1, 2, 500, 1000])
def test_kth_largest_value(spark, k):
    df = spark.range(1000).select((F.pmod(F.col("id") * 7, F.lit(500)) / 3).alias("x"))
    assert kth_largest(df, "x", k) == sorted((i * 7 % 500 / 3 for i in range(1000)), reverse=True)[k - 1]


def test_empty_tables_and_clashing_columns(spark):
    scans = {
        "secrets": scan_secrets,
        "license": scan_licenses,
        "quality": judge_quality,
        "pieces": lambda df: encode_pieces(df, PIECES),
        "main": lambda df: extract_text(df, "text"),
    }
    for name, scan in scans.items():
        df = spark.createDataFrame([(1, "a few words", 5), (1, "a few words", 5), (None, None, None)], f"id long, text string, {name} int")
        assert scan(df).columns == ["id", "text", name]
        rows = scan(df).collect()
        assert sorted(r.id or 0 for r in rows) == [0, 1, 1]
        assert rows[0][name] is not None
        assert scan(df.where("false")).count() == 0
    pieces = spark.createDataFrame([(1, 4, "x", 9), (2, 3, "y", 9)], "rank int, length long, row string, offset int")
    assert sorted((r.rank, r.row, r.offset) for r in pack(pieces, 8).collect()) == [(1, "x", 0), (2, "y", 4)]


def test_common_lengths_are_shared_out_by_their_count(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.packing.GROUP_TOKENS", 1000)
    df = spark.range(9000).selectExpr("id doc_id", "0 piece", "if(id % 3 = 0, 10, 4L) length")
    packed = pack(df, 10)
    assert check_packed(packed.collect(), 10) == 3000 + 3000  # the full ones, and the others by twos
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = packed.where("length = 4").select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in parts) < 6000  # no task ranks all pieces of the most common length


def test_an_encoder_remembers_only_chunks_met_again_and_asks_for_few_words_at_a_time(monkeypatch):
    ids, model, sizes = ChunkIds(open(WORDS).read()), Tokenizer.from_file(WORDS), []
    encode = ids.encoder.encode_some
    monkeypatch.setattr(ids.encoder, "encode_some", lambda words: sizes.append(len(words)) or encode(words))
    letters = "abcdefghijklmnopqrstuvwxyz"
    rare = " ".join(a + b + c for a in letters for b in letters for c in letters)
    texts = [rare, "It's the end, isn't it?", "", "the end"]
    for _ in range(3):
        for text in texts:
            want = model.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids.ids([text])[0], "<u4").tolist() == want
        texts = texts[1:]
    assert {"the", "end"} <= ids.known.keys()
    assert len(ids.known) < 100
    assert max(sizes) <= CALL_WORDS < sum(sizes)


def test_chunks_met_again_take_little_memory():
    ids, letters = ChunkIds(open(WORDS).read()), "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in "aeiou")
    ids.ids([text])
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    ids.ids([text])
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert len(ids.known) > 80_000
    assert taken < 60 * len(ids.known)


def test_characters_without_a_piece_leave_the_chunks_beside_them_alone():
    model = MergeModel(open(PIECES, "rb").read())
    chunks = [" one", "", " a\U0001f600b", "\u2581", " two", "x" * 40, "\0"]
    keys = np.arange(len(chunks), dtype=np.uint32)
    for limit in (0, 1 << 30):
        alone = [model.spell(model.merge_long(list(c), int(k), limit)) for c, k in zip(chunks, keys)]
        assert model.merge(chunks, keys, limit) == alone
    assert model.merge([], keys[:0], 0) == []
