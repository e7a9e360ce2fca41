"""Corpus jobs: each takes the session and a folder of tables, and returns one row for each document."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlog.llm.decontamination import EVIDENCE, benchmark_coverage
from sessionlog.llm.jaccard_join import similar_groups
from sessionlog.llm.language import language_of, train_language
from sessionlog.llm.licence_scan import find_licences
from sessionlog.llm.links import broadcast_if_small
from sessionlog.llm.packing import pack_documents
from sessionlog.llm.secret_scan import BASE_RULES, find_secrets
from sessionlog.llm.simhash import close_fingerprint_groups
from sessionlog.llm.stream_dedup import deduplicate
from sessionlog.llm.token_files import read_token_files, write_token_files
from sessionlog.llm.tokens import frequent_pre_tokens, token_count
from sessionlog.llm.toxicity import toxicity_score, train_toxicity
from sessionlog.llm.vector_codes import compress
from sessionlog.plans.storage import read_table, write_table


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bucket(parts: int):
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on two thirds of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    score = toxicity_score(train_toxicity(docs.where(_bucket(3) != 1), labels), F.col("text"))
    scored = docs.select("doc_id", (_bucket(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    tokens = token_count(docs, F.col("text"), _tokenizer(), frequent_pre_tokens(docs))
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return sizes.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85).drop("text_key")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and list what the files hold."""
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), _tokenizer()))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return deduplicate(read_table(spark, tables_dir, "documents")).drop("file", "row")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the benchmark item it covers best, and whether it covers half of it or more.

    Items of fewer than `EVIDENCE` words are measured as if they had so many.
    """
    covered = benchmark_coverage(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), least_length=EVIDENCE)
    return covered.drop("text_key").withColumn("contaminated", F.col("coverage") >= 0.5)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8192 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pack `docs` by the number of ids that token files hold for them: their tokens and the end id."""
    tokens = token_count(docs, F.col("text"), _tokenizer(), frequent=[]) + 1
    return pack_documents(write_table(docs.select("doc_id", tokens.alias("n_tokens")), "token-counts"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places by kind, with a digest of the places of the three main kinds."""
    main = [rule.kind for rule in BASE_RULES]
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in main]
    base = written(F.filter("found", lambda s: s["kind"].isin(main)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licences(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language(docs.where(_bucket(5) != 0))
    found = docs.select("doc_id", (_bucket(5) == 0).alias("held_out"), language_of(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its group: documents connected by fingerprints up to three bits apart."""
    found = close_fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four codebook numbers, with its error, that of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, tables_dir, "embeddings"))
    codes = write_table(codes, "vector-codes")
    by_label = write_table(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    written = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    digest = hashlib.sha256((books.text() if books else "").encode()).hexdigest()
    joined = codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", written.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
