"""The whole chain from documents to packed sequences."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.secrets import Novelty, find_spans, redact


SECRET = " The password = hunter2hunter2 works."  # made up for the test


def test_packed_sequences_hold_the_kept_documents_without_their_secrets(spark, sf0001, tmp_path):
    data_dir = str(tmp_path)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("text", F.concat("text", F.lit(SECRET)))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{data_dir}/labels.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows, got, filled = corpus_pipeline.run(spark, data_dir).collect(), defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        got[r.doc_id] += r.ids
        filled[r.sequence_id] += r.length
    assert len(texts) / 4 < len(got) < len(texts) and max(filled.values()) <= 4096

    tokenizer, novelty = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), Novelty()
    for doc_id, ids in got.items():
        text = texts[doc_id]
        assert ids == tokenizer.encode(redact(text, find_spans(text, novelty)), add_special_tokens=False).ids + [1]
        assert "hunter2" not in tokenizer.decode(ids).replace(" ", "")
