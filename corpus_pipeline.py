"""From raw documents to token ids, in five stages.

Low-quality documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, personal data is taken out, and the rest becomes token ids. Every
stage reads what the one before wrote, so a failed run repeats one stage only.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from cohort_analytics.functions.common import scratch_path
from cohort_analytics.llm import (byte_bpe, decontamination, near_duplicates, personal_data,
                                  quality_rules)


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.clean_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def keep_off_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return personal_data.sanitise(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks, keep="tokens")


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_off_benchmarks),
    ("personal_data", remove_personal_data),
    ("byte_bpe", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents and return the last one's rows.

    Stages are written under the session's checkpoint folder; without one, as on a single
    machine, under a new temporary folder.
    """
    root = scratch_path(spark, "corpus") or tempfile.mkdtemp(prefix="corpus-")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
