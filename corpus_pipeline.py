"""Corpus preparation: raw documents in, token files of a clean and mixed corpus out.

Each stage takes (spark, docs, folder of input tables) and returns a
DataFrame, which is written as Parquet and read again as the next stage's
documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtrack.llm import decontamination, language_profiles, simhash, source_mixing, token_files
from fixtrack.llm.jobs import tokenizer_file
from fixtrack.sources.storage import new_run_folder, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter; fills in the language where it is missing."""
    found = language_profiles.identify_languages(docs, language_profiles.learn_profiles(docs))
    known = found.where(F.col("lang_pred") != language_profiles.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_first_of_groups(docs, shingle=3, max_bits=3)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; drops documents that hold little else."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.remove_passages(decontamination.find_passages(docs, benchmark)).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Orders the documents so that every stretch has the target mix of sources; all stay."""
    mixed = source_mixing.mix_sources(docs)
    order = ["mix_block", "mix_row"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files in the order of the documents' own files and describes each document."""
    try:
        placed = docs.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
        order = [F.col("file_name"), F.col("row_index")]
    except AnalysisException:  # not read from files, so there is no order to keep
        placed, order = docs, None
    target = new_run_folder(spark, "tokens")
    token_files.write_token_files(placed, target, tokenizer_file(), order)
    return token_files.with_checksums(token_files.read_token_files(spark, target))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_by_source),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each one's result written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
