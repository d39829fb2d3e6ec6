"""Turn raw documents into training tokens, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of
the tables, and returns documents for the next one; the last returns token ids. Every
stage's result is written before the next one reads it, so a lost executor costs part
of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.llm.decontamination import drop_contaminated
from parley.llm.jobs import read_table
from parley.llm.learning import id_remainder
from parley.llm.pieces import encode, model_path
from parley.llm.quality import keep_good
from parley.llm.secret_scan import mask_secrets
from parley.llm.simhash import keep_one_of_each_group
from parley.plans.scratch import new_scratch_path, remove_own_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; one fold of the labels is never learnt from."""
    return keep_good(docs, read_table(spark, sf_dir, "labels").where(id_remainder("doc_id", 3) != 1))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The vocabulary pieces of each document: its best segmentation, the next best and their scores."""
    return encode(docs, model_path())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secrets", secrets_masked),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the last stage's result."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_own_path(spark, before)
        before = path
    return STAGES[-1][1](spark, docs, sf_dir)
