"""Prepare a document corpus for training: filter, deduplicate, mask and pack it.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table in turn.
Each stage is a function of ``(spark, docs, tables_dir)``; its result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language, packing, secrets, simhash, toxicity
from marketlens.llm.queries import table, tokenizer_file
from marketlens.llm.tasks import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the classifier, learnt from ``labels``, finds toxic."""
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels")))
    return scored.where("score < 0.5").select(docs.columns)


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents without letters or far from every known language."""
    identified = language.identify(docs, language.fit_languages(docs))
    return identified.where("not rejected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, without an id only if none has one.

    Rows are told apart by id and text, so different texts under one id are different documents.
    """
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    key = {"_unnamed": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", no_id),
           "_digest": F.coalesce(F.md5("text"), F.lit(""))}
    rows = docs.select(F.struct(*(value.alias(name) for name, value in key.items())).alias("doc_id"), "text")
    first = simhash.near_duplicates(rows, words=4, max_bits=4).select("component_id.*").distinct()
    # The join and the search for repeated rows use the same keys, so texts are shuffled once.
    return docs.withColumns(key).join(first, [*key], "left_semi").dropDuplicates([*key]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mask in place of passwords, keys and other secrets."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
