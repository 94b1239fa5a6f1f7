"""Corpus jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding) as Parquet. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtrack.llm import (
    decontamination,
    language_profiles,
    line_spread,
    quality_model,
    repeated_text,
    secret_scan,
    simhash,
    source_audit,
    source_mixing,
    token_alignment,
    token_counts,
    token_files,
    vector_search,
)
from fixtrack.sources.storage import new_run_folder, stored


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside fold 0 of 5."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    profiles = language_profiles.learn_profiles(docs.where(~held_out))
    found = language_profiles.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones outside fold 1 of 3."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    weights = quality_model.train_quality_model(docs.where(~held_out).join(labels, "doc_id"))
    scored = quality_model.score_quality(docs, weights)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus and of each source for every context limit."""
    docs = _table(spark, folder, "documents")
    return token_counts.context_totals(token_counts.length_histogram(docs, tokenizer_file()))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten benchmark words, and from which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a corpus mixed by the square roots of the source sizes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs).select("doc_id", "source", "mix_block", "mix_row")


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_spread.remove_widespread_lines(docs)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, max_bits=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    rows = vector_search.usable_vectors(_table(spark, folder, "embeddings"))
    return vector_search.nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of all documents and describes each document as read back from them."""
    target = new_run_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), target, tokenizer_file())
    return token_files.with_checksums(token_files.read_token_files(spark, target))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier in the corpus."""
    found = repeated_text.find_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=100)
    return repeated_text.describe_cuts(found)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    files = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return token_alignment.rate_links(aligned, *files)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge in their words, and by which words."""
    return source_audit.audit_sources(_table(spark, folder, "documents"), min_docs=10, top=10)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each known form, and where all of them lie."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.learn_secrets(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    known = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )
