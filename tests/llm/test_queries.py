"""The corpus jobs on a table with nulls, repeated rows and repeated keys."""

import os

import pytest

from stratus.llm import queries
from stratus.llm.rank_tokenizer import encoding


@pytest.mark.parametrize("job", [
    queries.page_main_text, queries.packed_documents, queries.document_toxicity, queries.document_groups,
    queries.document_secrets, queries.document_language, queries.nearest_embeddings, queries.document_tokens,
])
def test_runs_on_odd_rows(spark, data_root, job):
    assert job(spark, os.path.join(data_root, "odd")).count() > 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = {i for r in corpus_pipeline.run(spark, small_dir).collect() for i in r.doc_ids}
    assert 0.7 * docs.count() < len(packed) <= docs.count()


def test_pipeline_names_the_texts_its_pieces_count(spark, small_dir):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(rows[0].texts).collect()}
    encode = encoding(queries.tokenizer_file(queries.RANKS)).encode_ordinary
    ends = {}
    for piece in (p for r in rows for p in r.pieces):
        ends[piece.doc_id] = max(piece.end, ends.get(piece.doc_id, 0))
    assert ends == {id: len(encode(text or "")) for id, text in texts.items()}
