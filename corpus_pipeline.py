"""Corpus preprocessing pipeline: quality selection, rule filtering, near-deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last
preserve their input columns. Null text is treated as empty, rows with null or duplicate IDs are distinguished by their
other columns, and every stage accepts empty input. Text is never truncated or shuffled, and extra columns are passed
through regardless of their names.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.llm.bpe import tokenize
from dwellmark.llm.host_rules import evaluate_documents
from dwellmark.llm.importance import resample_documents
from dwellmark.llm.mixing import mix_documents
from dwellmark.llm.rows import filter_documents, restore_columns, stash_columns
from dwellmark.llm.simhash import SimHashConfig, without_near_duplicates
from dwellmark.llm.tables import read_corpus
from dwellmark.llm.text import encode_utf8
from dwellmark.llm.vocabulary import load_vocabulary
from dwellmark.session import build_session
from dwellmark.sources.outputs import build_once
from dwellmark.staging import resolve_output_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select non-blank documents by importance resampling toward the high-quality examples in ``labels``."""
    return filter_documents(
        docs, resample_documents(docs, read_corpus(spark, sf_dir, "labels"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return filter_documents(docs, evaluate_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return without_near_duplicates(docs, SimHashConfig(shingle_words=3, radius=3))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Existing columns with these three names are overwritten; all others are preserved.
    """
    texts = stash_columns(
        docs, "text", text=F.col("text"), text_hash=F.xxhash64(encode_utf8("text"))
    )
    tokens = tokenize(texts, load_vocabulary()).withColumn(
        "round_trips", F.xxhash64("decoded") == F.col("text_hash")
    )
    return restore_columns(
        tokens, docs.drop("text"), "token_ids", "n_tokens", "round_trips"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", select_by_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet, and return the final output.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = resolve_output_dir(spark, out_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        path = build_once(
            spark,
            f"{output_root}/{name}",
            partial(_write_stage_output, apply_stage, docs, sf_dir),
        )
        docs = spark.read.parquet(path)
    return docs


def _write_stage_output(
    apply_stage: Stage, docs: DataFrame, sf_dir: str, path: str
) -> None:
    apply_stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output).groupBy("source").sum(
        "n_tokens"
    ).show()
