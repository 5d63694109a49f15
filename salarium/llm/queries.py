"""The text operators applied to a folder of tables with `documents` and `labels`.

Each job takes the session and the folder, covers every row and whole texts, and
returns one row per document.  Tokenizer files are found through the environment
variable TOKENIZER_DIR unless their folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm import (
    bpe,
    embedding_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    token_files,
    tokenizer_alignment,
    toxicity,
)
from salarium.sources.tables import new_run_dir, read_table

WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def weighed_documents(docs: DataFrame) -> DataFrame:
    """What mixing needs to know of each document: its tokens and a topic."""
    rows = docs.withColumn("n_tokens", mixing.count_words(F.col("text")))
    return rows.withColumn("topic", mixing.text_form(F.coalesce("text", F.lit("")), F.col("n_tokens"))).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of every document, half of all tokens with tempered shares."""
    return mixing.mix_sources(weighed_documents(read_table(spark, data_dir, "documents")))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under the model of trusted text, and the verdict."""
    return quality_classifier.classify_quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each one lies."""
    root = new_run_dir(spark, "token_files")
    root = root if "://" in root else f"file://{root}"
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), vocabulary(WORD_BPE), END_ID, root)
    return token_files.read_token_files(files, root).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; checksums of the ids and of the decoded text."""
    path = vocabulary(WORD_BPE)
    return bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram segmentation."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary(PIECES))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a checksum of the rest."""
    return substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document's byte-level tokens with its pieces, with corpus-wide pair counts."""
    return tokenizer_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), vocabulary(BYTE_BPE), vocabulary(PIECES))
