"""The operators with production parameters, over the tables of one folder.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
piece, page, query or vector, with digests in place of long contents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, chat, codes, language, neighbours, packing, pivots, repair, secrets, sharding, simhash, toxicity, urls
from marketlens.llm.tasks import as_batches, join_groups, runs, stored
from marketlens.tables import table_path

HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0"

# Hosts and paths that are allowed or blocked whatever their pages are like.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted, then read back from the formatted text."""
    read = chat.read_chats(chat.format_chats(rows))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by SimHash over four words, at four or fewer differing bits."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out(), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label linked at a cosine of 0.98 or more."""
    return pivots.near_vectors(table(spark, tables_dir, "embeddings"), least=0.98)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked, by rule or by the labels of pages on the same host.

    The number in a page's url is the id of the document it shows. A page whose
    document is labelled as of low quality or toxic counts as bad.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    shown = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/]*/?$', 1) as bigint)")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad")
    outcomes = pages.withColumn("doc_id", shown).join(table(spark, tables_dir, "labels"), "doc_id").select("url", bad)
    return urls.judge_pages(pages, outcomes, URL_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the known forms, and all spans."""
    rows = secrets.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind != "entropy")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(number, secrets.KINDS),
                       F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(), "lang_pred", "score", "rejected")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    coded = bpe.encode_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                 keep=["doc_id"])
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts in one shard.

    A null text counts as an empty one; each document takes one byte more than its text.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"))
    return sharding.shard_rows(docs, "digest", "size", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every vector with its error, the error of its label and a digest of the codebooks."""
    found = codes.compress(table(spark, tables_dir, "embeddings"))
    said = ",".join(map(str, found.codebooks.ravel().tolist()))
    rows = stored(found.rows.withColumn("_label", F.coalesce(F.col("label").cast("string"), F.lit("none"))))
    labels = stored(rows.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_rows")))
    return join_groups(rows, labels, "_label", "_rows").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(said.encode()).hexdigest()).alias("codebooks_sha256"))


def text_digests(lines: DataFrame) -> DataFrame:
    """SHA-256 of the newline-joined ``lines`` of each conv_id in order of part, read piece by piece; null lines are skipped."""
    arrow = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(key: tuple, parts: Iterator[tuple]) -> tuple:
        found, joint = hashlib.sha256(), b""
        for _, text in parts:
            if text is not None:
                found.update(joint + text.encode())
                joint = b"\n"
        return *key, found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches((digest(*conversation) for conversation in runs(batches, 1)), arrow)

    return (lines.select("conv_id", "part", "lines").repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(run, "conv_id long, repaired_sha256 string"))


def repaired_conversations(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair and a digest of the repaired text.

    ``ids`` lists the conversations (conv_id); those without a row have no faults and an empty text.
    """
    conversations, turns = repair.repair_conversations(rows)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    digests = text_digests(turns.withColumn("lines", F.when(F.size("turns") > 0, said)))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (ids.select(F.col("conv_id").cast("long")).distinct().join(conversations, "conv_id", "left")
            .join(digests, "conv_id", "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
