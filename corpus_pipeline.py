"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret masking and tokenization.

Each stage reads the previous stage's full output and checkpoints its result as Parquet, so losing an
executor only recomputes part of one stage. Every stage except the last preserves its input columns.
Empty input produces empty output at every stage, and texts are never truncated.
A stage's intermediate tables are removed when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hourbridge.llm.bpe import encode_documents
from hourbridge.llm.decontamination import drop_contaminated
from hourbridge.llm.near_dedup import drop_near_duplicates
from hourbridge.llm.quality import drop_low_quality
from hourbridge.llm.queries import read_table, read_training_labels
from hourbridge.llm.secret_scan import redact_secrets
from hourbridge.sources.storage import Folder, resolve_output_folder, staging_scope

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on the labels table, including texts that are null or have no words."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% similarity, keeping one row for each group's smallest id and all rows with a null id."""
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), min_words=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute n_chars if the column exists. Null text stays null."""
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ``ids`` and n_tokens, overwriting those columns if present. Null text has no tokens."""
    encoded_df = encode_documents(
        docs, keep=[name for name in docs.columns if name != "text"]
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the `STAGES` on the documents table in ``sf_dir``.

    A rerun with the same ``out_dir`` skips completed stages, or raises ValueError if the input has changed.
    """
    input_folder = Folder(spark, sf_dir).qualified
    output_folder = resolve_output_folder(spark, out_dir)
    inputs = {"folder": input_folder.path} | {
        name: (input_folder / f"{name}.parquet").size() for name in INPUT_TABLES
    }
    if inputs != (
        saved_inputs := output_folder.load_note("inputs")
        or output_folder.save_note("inputs", inputs)
    ):
        raise ValueError(
            f"{output_folder.path} holds a run on other input: it was {saved_inputs} and is now {inputs}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if not output_folder.has_table(name):
            with staging_scope(), output_folder.publishing(
                f"{name}.parquet"
            ) as temp_folder:
                stage_fn(spark, docs, sf_dir).write.parquet(temp_folder.path)
        docs = read_table(spark, output_folder.path, name)
    return docs
