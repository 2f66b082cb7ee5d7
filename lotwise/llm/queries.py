"""Queries that run each text operator with production settings, given a SparkSession and a folder of Parquet tables.

Where an operator returns texts or ids, the query reports their digests, which are easy to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from lotwise import scratch
from lotwise.llm import (
    bpe,
    decontamination,
    html_extraction,
    line_dedup,
    simhash,
    token_store,
    top_k,
)
from lotwise.llm.language_id import LanguageIdentifier
from lotwise.llm.lm_scoring import LanguageModel
from lotwise.operators.sizing import repartition_if_needed

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the local directory set in TOKENIZER_DIR."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def token_digests() -> list[Column]:
    """Summarise the columns `token_ids` and `decoded` as `n_tokens`, `ids_sha256` and `decoded_sha256`."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and flag contaminated documents."""
    overlaps = decontamination.find_overlaps(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return overlaps.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and report line counts and a digest of each cleaned text."""
    cleaned = line_dedup.remove_duplicate_lines(
        _read_documents(spark, folder), min_documents=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking SimHash fingerprints of 3-word shingles within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and then decode every document with the multilingual byte-level BPE vocabulary."""
    ranks = bpe.read_ranks(spark, tokenizer_path(RANK_FILE))
    return bpe.encode_texts(_read_documents(spark, folder), ranks, decode=True).select(
        "doc_id", *token_digests()
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using wrappers inferred from pages on the same host."""
    extracted = html_extraction.extract_main_text(
        repartition_if_needed(read_table(spark, folder, "pages"), "page_id")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on six of seven folds, and score every document."""
    documents = _read_documents(spark, folder).select("doc_id", "text")
    model = LanguageModel.fit(documents.filter(~_is_holdout(folds=7)))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = model.score(documents)
    return scored.select(
        "doc_id",
        _is_holdout(folds=7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on three of four folds, and predict every document's language."""
    documents = _read_documents(spark, folder).select(
        "doc_id", "text", "lang", _is_holdout(folds=4)
    )
    identifier = LanguageIdentifier.fit(documents.filter(~col("held_out")))
    return identifier.predict(documents).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 other embeddings by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read it back, and report each document's offset, length and checksum."""
    path = scratch.new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        read_table(spark, folder, "documents"),
        path,
        tokenizer_path(TOKENIZER_FILE),
        END_ID,
    )
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, folder, "documents"), "doc_id")


def _is_holdout(folds: int) -> Column:
    """Flag one of `folds` folds as the holdout set, based on the CRC32 of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2).alias("held_out")
