"""Queries that run each operator with its production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.bpe_codec import encode
from odflow.llm.chat import format_chats
from odflow.llm.decontamination import flag_contaminated
from odflow.llm.jaccard_join import similarity_groups
from odflow.llm.line_dedup import remove_repeated_lines
from odflow.llm.quality import fit_quality, score_quality
from odflow.llm.suffix_dedup import remove_repeated_passages
from odflow.llm.token_counts import count_tokens
from odflow.llm.toxicity import fit_toxicity, score_toxicity
from odflow.llm.training import is_held_out
from odflow.llm.vocabulary import WordVocabulary
from odflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def load_default_vocabulary(tokenizer_dir: str | None = None) -> WordVocabulary:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return WordVocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding the 20% holdout."""
    return read_table(spark, tables_dir, "labels").filter(~is_held_out())


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction, toxic passages and holdout flag."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, tables_dir))
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "passages"
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, training_labels(spark, tables_dir))
    return score_quality(docs, model).select(*_prediction_columns(QUALITY_THRESHOLD))


def chat_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render conversations for training, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, tables_dir, "conversations"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen runs of lines; return each document's text and removal counts."""
    return remove_repeated_lines(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items found in each document, at 75% or more of their 5-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return flag_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context length."""
    counts = count_tokens(
        read_table(spark, tables_dir, "documents"), load_default_vocabulary()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents into connected components by 5-word shingle Jaccard similarity >= 0.75."""
    return similarity_groups(read_table(spark, tables_dir, "documents")).drop(
        "text_hash", "is_first"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    return encode(docs, load_default_vocabulary(), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
