"""Token files: block packing, ranges, and documents against the tokenizer's own output."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tessera.llm.packing import Remembered
from tessera.llm.token_files import BLOCK, TokenFile, WordIds, file_bytes, read_tokens, word_ids, write_tokens
from tessera.session import output_dir

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, 3 * BLOCK + 7])
@pytest.mark.parametrize("most", [1, 200, 50_000, 2**32 - 1])
def test_any_ids_round_trip_and_ranges_read_alone(n, most):
    draw = np.random.default_rng(n)
    ids = draw.integers(0, most, n, dtype=np.uint32)
    ids[::97] = most  # outliers
    file = TokenFile.open(file_bytes([4, None], [n, 0], ids, part=3, start=9))
    assert (file.part, file.start, file.keys, file.ends.tolist()) == (3, 9, [4, None], [n, n])
    assert (file.ids(0, n) == ids).all()
    for start, end in draw.integers(0, n + 1, (20, 2)).tolist():
        assert (file.ids(start, end) == ids[start:end]).all()


def test_common_small_ids_take_less_room_than_outliers_would():
    ids = np.full(BLOCK * 8, 5, np.uint32)
    ids[::50] = 50_000
    assert len(file_bytes([1], [len(ids)], ids)) < len(ids) / 4


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t.,'saB3é&́\x00\x1c "), st.characters(codec="utf-8"))))
def test_remembered_chunks_give_the_tokenizers_ids(text):
    ids = word_ids(open(MODEL).read())
    assert ids.by_chunk
    want = Tokenizer.from_file(MODEL).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids.ids(text), "<u4").tolist() == want


def test_a_chunk_is_encoded_as_part_of_a_later_one():
    ids, model = word_ids(open(MODEL).read()), Tokenizer.from_file(MODEL)
    for text in ("\n b", "a\tb\n", "00\n0", "x\na\tb"):
        assert np.frombuffer(ids.ids(text), "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_together_as_alone_and_each_chunk_is_looked_up_once(monkeypatch):
    texts = ["It's one, two.\nThree", "", "two. \n\tone,  two", "a\0b", "\n", "one, two.\n", "é,\n%, 3rd"] * 2
    ids, model, asked = WordIds(open(MODEL).read()), Tokenizer.from_file(MODEL), []
    find = ids.find
    monkeypatch.setattr(ids, "find", lambda chunks: asked.extend(chunks) or find(chunks))
    got = [np.frombuffer(found, "<u4").tolist() for found in ids.all_ids(texts)]
    assert got == [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) == len(set(asked))


def test_remembered_chunks_take_little_memory():
    ids, letters = WordIds(open(MODEL).read()), "abcdefghijklmnopqrstuvwxyz"
    text = "".join(f" {a}{b}{c}{d}" for a in letters for b in letters for c in letters for d in "aeiou")
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    ids.ids(text)
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 60 * len(ids.known)


def test_chunks_are_forgotten_when_they_take_too_many_bytes():
    known, asked = Remembered(again=False, most=4000), []

    def encode(chunks):
        asked.extend(chunks)
        return [None if c == "?" else c.upper().encode() for c in chunks]

    for i in range(300):
        chunks = ["often", "?", f"once {i}", "x" * i]
        assert known.find(chunks, encode) == [b"OFTEN", None, f"ONCE {i}".encode(), b"X" * i]
        assert known.size() < 5000
    assert asked.count("often") == 1


def test_documents_are_read_back_in_order(spark):
    texts = {9: "It's a test.\n\nTwo  spaces, 3rd line!", 2: None, 5: "", 7: "word " * 30_000, None: "No key", -4: "é\nB"}
    rows = [(k, t, "x") for k, t in texts.items()] + [(9, "again", "y")]
    df = spark.createDataFrame(rows, "id long, body string, start string")
    path = output_dir(spark, "tokens")
    write_tokens(df, path, MODEL, key="id", text="body", end_id=7, file_ids=1000)
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, -4, 2, 5, 7, 9, 9]
    model, start = Tokenizer.from_file(MODEL), 0
    bodies = [[t or "" for k, t, _ in rows if k == r.doc_id] for r in got]
    for row, possible in zip(got, bodies):
        assert row.ids in [model.encode(t, add_special_tokens=False).ids + [7] for t in possible]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += row.n_tokens


def test_no_documents_and_wrong_files(spark):
    path = output_dir(spark, "tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, MODEL)
    assert read_tokens(spark, path).collect() == []
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile.open(b"something else")
