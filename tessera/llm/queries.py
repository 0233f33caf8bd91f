"""The operators over the tables of a data folder, one row per document, vector or page.

``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html) lie in the folder as Parquet.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.html import extract_text
from tessera.llm.importance import resample
from tessera.llm.licenses import scan_licenses
from tessera.llm.manifest import leaf_hash, prove_rows
from tessera.llm.packing import pack_documents
from tessera.llm.pieces import decode_pieces, encode_pieces
from tessera.llm.prefixes import prefix_tree
from tessera.llm.quality import judge_quality
from tessera.llm.secrets import scan_secrets
from tessera.llm.simhash import simhash_groups
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.llm.urls import judge_urls
from tessera.llm.vectors import vector_groups
from tessera.session import output_dir
from tessera.sources.tables import read_table

#: Listed prefixes of the URL filter, with their verdicts.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all."""
    return scan_secrets(texts(spark, data_dir), keep_text=False).select("doc_id", "secrets.*")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn by importance resampling towards those labelled good."""
    return resample(texts(spark, data_dir), read_table(spark, data_dir, "labels"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document with merge dropout, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    hashed = texts(spark, data_dir).withColumn("hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    encoded = encode_pieces(hashed, model, keep_text=False).select("doc_id", "hash", "pieces.ids")
    decoded = decode_pieces(encoded, model)
    same = F.xxhash64("decoded.text") == F.col("hash")
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), same.alias("lossless"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(texts(spark, data_dir), keep_text=False).select("doc_id", "license.*")


def vector_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))


def quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratio and quality verdict of every document."""
    return judge_quality(texts(spark, data_dir), keep_text=False).select("doc_id", "quality.*")


def url_check(pages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Verdict on every page's URL: by ``URL_RULES``, else ``block`` when it is one of the URLs in ``blocked``."""
    judged = judge_urls(pages.select("page_id", "url"), URL_RULES, blocked)
    return judged.select("page_id", "host", "path", "rule", "verdict", "listed")


def token_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document tokenized and packed into sequences of 4096 tokens: each piece's place and checksum."""
    packed = pack_documents(texts(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def text_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(texts(spark, data_dir))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, keep_html=False).select("page_id", "url", "main.*")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to binary files and read back: place, number and checksum."""
    path = output_dir(spark, "tokens")
    write_tokens(texts(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path, keep_ids=False)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents by language, checked against documents of which every seventh or so has changed."""
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changes = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(changes, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, changed = (leaf_hash(*(n if f == "n_chars" else F.col(f) for f in fields)) for n in (F.col("n_chars"), n_chars))
    return prove_rows(docs, leaf, F.when(changes, changed).otherwise(leaf))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each begun with up to three turns of the first of its twenty."""
    conv = F.col("conv_id")
    head = F.crc32(conv.cast("string").cast("binary")) % 4
    return prefix_tree(read_table(spark, data_dir, "conversations"), conv - F.pmod(conv, F.lit(20)), head, longest_head=3)
