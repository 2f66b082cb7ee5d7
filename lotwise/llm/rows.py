"""Helpers for joining per-document results back to their source documents.

The join key is the document id plus a hash of the text, so null and duplicate ids do not cause false matches. During
the join, the original columns are packed into one struct to avoid name collisions with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from lotwise.functions.columns import ColumnOrName, column
from lotwise.operators.joins import join_lookup

DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key(id_column: ColumnOrName, text_column: str) -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [
        column(id_column).alias("doc_id"),
        xxhash64(column(text_column)).alias("text_hash"),
    ]


def join_document_results(
    documents: DataFrame, results: DataFrame, id_column: ColumnOrName, text_column: str
) -> DataFrame:
    """Left join each document, packed into the struct `row`, to at most one row of `results`.

    If `results` is small enough, it is broadcast to avoid shuffling the document text.
    """
    packed = documents.select(
        struct("*").alias("row"), *document_key(id_column, text_column)
    )
    return join_lookup(packed, results, DOCUMENT_KEY, match_nulls=True)
