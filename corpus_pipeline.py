"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and returns what it keeps,
with the columns of documents; the last one returns each document's place in a training sequence.
`run` writes what each stage returns and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlog.llm.decontamination import EVIDENCE, benchmark_coverage
from sessionlog.llm.jaccard_join import similar_groups
from sessionlog.llm.jobs import packed
from sessionlog.llm.links import broadcast_if_small
from sessionlog.llm.stream_dedup import deduplicate
from sessionlog.llm.toxicity import toxicity_score, train_toxicity
from sessionlog.plans.storage import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, by a model trained on the labelled ones.

    A null text reads as empty; repeated rows have one score, so they stay or go together.
    """
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.7)


def _without(docs: DataFrame, dropped: DataFrame, **keys) -> DataFrame:
    """Rows of `docs` whose keys are not in `dropped`; nulls equal each other. Its own columns may have any names."""
    rows = docs.select(F.struct("*").alias("kept"), *(value.alias(f"kept_{name}") for name, value in keys.items()))
    same = [F.col(f"kept_{name}").eqNullSafe(F.col(name)) for name in keys]
    return rows.join(broadcast_if_small(write_table(dropped.select(*keys), "dropped"), 200_000), same, "left_anti").select("kept.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    copies = deduplicate(docs).where("not kept")
    return _without(docs, copies, file=F.col("_metadata.file_path"), row=F.col("_metadata.row_index"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = similar_groups(docs)
    others = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _without(docs, others, doc_id=F.col("doc_id"), text_key=F.xxhash64("text"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that cover less than half of every benchmark item, where short items count as `EVIDENCE` words."""
    leaks = benchmark_coverage(docs, read_table(spark, tables_dir, "benchmark"), least_length=EVIDENCE).where("coverage >= 0.5")
    return _without(docs, leaks.distinct(), text_key=F.xxhash64("text"))


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in training sequences, with an end id after it.

    A null or empty text takes the place of its end id; repeated rows are packed as often as they occur.
    """
    return packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
