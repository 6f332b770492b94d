"""From raw documents to packed training sequences.

Toxic documents and those without a language go, one document of each group of near
copies stays, secrets are blanked out, and what is left is packed. Each stage is
written as Parquet and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.language_id import UNDETERMINED, language, learn_profiles
from stratus.llm.packing import packed_sequences, token_count
from stratus.llm.queries import RANKS, table, tokenizer_file
from stratus.llm.secret_scan import learn_tagger, redacted
from stratus.llm.simhash import keep_one_per_group
from stratus.llm.toxicity import learn_examples, toxicity
from stratus.sources.storage import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less likely toxic than not, judged by the labelled ones among them."""
    index = learn_examples(table(spark, tables_dir, "labels"), docs)
    return docs.where(toxicity(index)["score"] < 0.5)


def drop_unreadable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that occur; texts without letters have none."""
    return docs.where(language(learn_profiles(docs))["lang_pred"] != UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by SimHash over three-word shingles at three bits
    or fewer."""
    return keep_one_per_group(docs, shingle_words=3, distance=3)


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return docs.withColumn("text", redacted(learn_tagger(docs))).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences that together hold every token of the documents."""
    return packed_sequences(docs.select("doc_id", token_count(tokenizer_file(RANKS)).alias("tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences. ``texts`` is the Parquet folder of the cleaned documents whose
    tokens the pieces count."""
    docs, path = table(spark, tables_dir, "documents"), ""
    for name, stage in STAGES:
        texts, path = path, new_run_dir(spark, f"corpus-{name}")
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs.withColumn("texts", F.lit(texts))
