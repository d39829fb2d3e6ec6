"""Runnable jobs over the text tables: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import (
    chat_windows,
    decontamination,
    language,
    periodic_runs,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    secret_scan,
    simhash,
    syncmers,
    toxicity,
)
from parley.llm.learning import id_remainder
from parley.sources.files import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside passages of benchmark items, and of which."""
    documents, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.benchmark_matches(documents, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learnt from two of three folds of the labels."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    model = quality.train_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(documents, model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    found = secret_scan.secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def sentencepiece_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of each document, and the hash of what the best one decodes to."""
    path = pieces.model_path()
    encoded = pieces.encode(read_table(spark, data_dir, "documents"), path)
    return pieces.decode(encoded, path).withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and the hash of what stays."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and how far it survives an edit of half the text."""
    return syncmers.fingerprints(read_table(spark, data_dir, "documents"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train_language(documents.where(id_remainder("doc_id", 4) != 2))
    named = language.identify_language(documents, model)
    return named.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from two of three folds of the labels."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(documents, model).alias("score"))
    return scored.select("*", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What a reader recovers of each conversation from its training windows, and their size."""
    return chat_windows.read_back(chat_windows.chat_windows(conversations, pieces.model_path()))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """How many runs each document has, the strongest one, and hashes of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents)
    best = F.col("strongest")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[best[name].cast("long").alias(name) for name in ("start", "length", "period")],
        F.floor(best["length"].cast("long") * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
