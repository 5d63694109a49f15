"""From raw documents to token ids for training, in five stages.

A stage takes the session, the documents its predecessor kept and the folder of
tables, and returns the documents it keeps (the last one: token ids).  `run` writes
each stage's result and reads it back, so a lost executor costs only tasks of the
current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm import bpe, mixing, near_dedup, quality_classifier, queries, substring_dedup
from salarium.sources.tables import new_run_dir, read_table, write_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are improbable under the model of trusted text."""
    verdicts = quality_classifier.classify_quality(docs, queries.trusted_documents(spark, data_dir))
    return docs.join(verdicts.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each doc_id.

    Texts with four fifths of their passages in common are near duplicates.  Rows without a doc_id stay."""
    copies = near_dedup.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    # Rows that repeat a doc_id were judged by the text that sorts first, so that row stays.
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("text").isNull(), "text"))
    kept = kept.groupBy("doc_id").agg(first.alias("row")).select("row.*")
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Rows without a doc_id stay as they are."""
    known = docs.where("doc_id IS NOT NULL")
    texts = substring_dedup.remove_repeated_passages(known, keep_layout=True)
    texts = texts.where("n_removed = 0 OR n_removed < n_words").select(
        "doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars")
    )
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    facts = known.groupBy("doc_id").agg(*[F.min(c).alias(c) for c in others]) if others else known.select("doc_id").distinct()
    return texts.join(facts, "doc_id").select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target weights.

    Rows without a doc_id cannot be drawn."""
    drawn = mixing.mix_sources(queries.weighed_documents(docs)).where("sampled").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    return bpe.encode(docs, queries.vocabulary(queries.WORD_BPE))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", sample_mixture),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the last one's result."""
    root = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{root}/stage_{number}")
    return docs
