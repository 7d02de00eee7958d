"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve their input columns. Null and empty texts pass every filter, and empty input
produces empty output. See each operator's docstring for how it handles null and duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.bpe_codec import encode
from odflow.llm.decontamination import drop_contaminated
from odflow.llm.jaccard_join import drop_near_duplicates
from odflow.llm.line_dedup import remove_repeated_lines
from odflow.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_vocabulary,
    training_labels,
)
from odflow.llm.toxicity import drop_toxic, fit_toxicity
from odflow.sources.tables import read_table
from odflow.workspace import make_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(
        docs, fit_toxicity(docs, training_labels(spark, sf_dir)), TOXICITY_THRESHOLD
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of one or more lines, keeping the first occurrence.

    Documents left blank as a result are dropped. `n_chars` is recomputed where the text changed.
    """
    # Nest the input columns in a struct to avoid name collisions with those the operator adds.
    input_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", input_struct))
    is_unchanged = F.col("n_lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (word 5-gram Jaccard >= 0.75), keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, token `ids`, `decoded` text and `n_tokens`."""
    tokens_df = encode(docs, load_default_vocabulary(), decoded=True)
    return tokens_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("ngram_jaccard_join", near_duplicates),
    ("benchmark_decontamination", decontamination),
    ("bpe_encoding", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
