"""Jobs over a tables folder: each function of ``(spark, tables_dir)`` applies one
operator to a whole table and reduces its output to one row per document, page or hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.byte_pair import round_trip
from stratus.llm.chat_pairs import split_pairs
from stratus.llm.language_id import language, learn_profiles
from stratus.llm.nearest_vectors import nearest, scaled
from stratus.llm.packing import packed_sequences, token_count
from stratus.llm.page_text import extract_pages
from stratus.llm.quality_votes import quality
from stratus.llm.secret_scan import learn_tagger, secret_spans
from stratus.llm.simhash import near_duplicates
from stratus.llm.token_alignment import aligned, count_links
from stratus.llm.toxicity import learn_examples, toxicity
from stratus.sources.storage import new_run_dir
from stratus.sources.tables import table_path

#: Files in the folder that TOKENIZER_DIR names.
TOKENIZER, RANKS, PIECES = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id: str, folds: int) -> Column:
    """A document's fold for held-out tests; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: ``(page_id, url, text, n_chars)``."""
    return extract_pages(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048, 4096 or 8192 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packed_sequences(docs.select("doc_id", token_count(tokenizer_file(RANKS)).alias("tokens")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of four folds in five:
    ``(doc_id, held_out, score, predicted, evidence)``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    index = learn_examples(table(spark, tables_dir, "labels").where(~held_out), docs)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(index).alias("t"))
    return scored.select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of each document over three-word shingles and the group of near copies it
    belongs to, linked at three bits or fewer: ``(doc_id, fingerprint, component_id)``."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, distance=3)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts per pattern, a digest of the pattern spans, and
    all spans as ``kind:start:end`` text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(learn_tagger(docs)).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != "tagged")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("assign", "access", "hex")), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two folds in three:
    ``(doc_id, held_out, lang_pred, score)``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(profiles).alias("l")).select(
        "doc_id", "held_out", "l.lang_pred", "l.score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows of ``embeddings`` with the highest inner product with each twentieth row,
    components taken as whole 64ths: ``(query_id, rank, vec_id, score)``."""
    rows = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled("embedding", 64).alias("vector")
    )
    return nearest(rows, rows.where("id % 20 = 0"), 20)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded and decoded again: ``(doc_id, n_tokens, ids_sha256,
    decoded_sha256)``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip(docs, tokenizer_file(TOKENIZER)).drop("text")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of two vocabularies that end together in each document, and how often their ids
    do so in all documents: ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``. The digest is empty for a document without tokens."""
    docs, files = table(spark, tables_dir, "documents"), (tokenizer_file(RANKS), tokenizer_file(PIECES))
    rows = aligned(docs, *files, count_links(docs, *files))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return rows.withColumn("groups_sha256", digest).drop("groups")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by rules that vote: ``(doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, quality, votes)``. Documents of fewer than
    50 words, or with most of them in repeated runs, are not kept whatever the vote."""
    judged = quality(table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes",
    )


def preference_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference pairs as ``(pair_id, prompt, chosen, rejected)`` texts; the rejects are stored
    with their reason."""
    texts, rejects = split_pairs(table(spark, tables_dir, "preference_pairs"))
    rejects.write.parquet(f"{new_run_dir(spark, 'preference-texts')}/rejects")
    return texts
