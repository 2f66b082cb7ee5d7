"""Tokenize raw documents after language filtering, line deduplication, near-duplicate removal and decontamination.

Every stage takes a Spark session, the previous stage's output, and the directory of the input tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from lotwise import scratch
from lotwise.llm import bpe, decontamination, line_dedup, simhash
from lotwise.llm.language_id import LanguageIdentifier
from lotwise.llm.queries import RANK_FILE, read_table, token_digests, tokenizer_path
from lotwise.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that clearly match none of the labelled languages, or whose text is null or has no letters.

    Unlabelled documents are filtered the same way. If no document has a label, all documents are dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute `n_chars`.

    Null texts and texts with no remaining lines are kept as empty strings.
    """
    deduped_df = line_dedup.remove_duplicate_lines(
        docs.select(struct("*").alias("row"), "text"), min_documents=10
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster.

    Exact duplicates share a cluster, as do all blank texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark passages. Texts without words are kept."""
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated_documents(docs, overlaps)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    encoded_df = bpe.encode_texts(
        docs, bpe.read_ranks(spark, tokenizer_path(RANK_FILE)), decode=True
    )
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    with scratch.temporary(spark):
        run(spark, args.input_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
