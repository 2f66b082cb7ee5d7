"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

The bit masks are built so that any two fingerprints within the radius match under at least one mask. There are no
false negatives, and candidate pairs are verified by Hamming distance. Exact duplicates share a fingerprint and count
as one node. Oversized buckets are recursively split on their unmasked bits, so tasks only process small buckets.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    size,
    struct,
    to_json,
)

from lotwise import scratch
from lotwise.functions.columns import column
from lotwise.llm.batches import split_by_size, positions_in_runs, map_text_batches
from lotwise.llm.components import EDGE_SCHEMA, connected_components, merge_edges
from lotwise.llm.rows import DOCUMENT_KEY, join_document_results, document_key
from lotwise.operators.joins import ManyToOne, join_lookup
from lotwise.operators.ranking import top_n_per_key

MAX_BUCKET = 256
# Each bit of radius doubles the number of masks.
MAX_RADIUS = 6

_SEED = 42
_BUCKET_KEY = ["mask", "masked"]
_SHINGLE_BATCH_SIZE = 100_000
_COMPARISON_BATCH_SIZE = 2_000_000


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` for every document.

    Documents are connected if their fingerprints differ in at most `radius` bits, and `component_id` is the smallest id
    in the connected component. Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer
    than `shingle_words` words is one shingle. Null and blank texts get fingerprint 0, which is matched like any other.

    Every input row produces one output row, including duplicates. Rows with a null id are included, but `component_id`
    is null only if every id in the component is null. Other columns are ignored. Empty input returns no rows.
    """
    members = _assign_components(
        documents, shingle_words, radius, id_column, text_column
    )
    return members.select(
        "doc_id",
        "fingerprint",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by text hash, then by the remaining columns.
    """
    members = _assign_components(
        documents, shingle_words, radius, id_column, text_column
    ).filter(col("keeper").isNotNull())
    is_canonical = col("keeper.doc_id").eqNullSafe(col("doc_id")) & (
        col("keeper.text_hash") == col("text_hash")
    )
    dedup_flags = (
        members.groupBy(*DOCUMENT_KEY, is_canonical.alias("keep_one"))
        .count()
        .filter("count > 1 OR NOT keep_one")
    )
    dedup_flags = scratch.checkpoint(dedup_flags.drop("count"))
    flagged = join_document_results(documents, dedup_flags, id_column, text_column)
    deduplicated = flagged.filter(col("keep_one").isNull())
    if dedup_flags.filter("keep_one").count():
        deduplicated = deduplicated.union(
            top_n_per_key(flagged.filter("keep_one"), DOCUMENT_KEY, [to_json("row")])
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text`: a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        count = min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : start + offset + count]
                    for offset in range(width)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", count
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(count, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks such that any `radius` bits outside `base_mask` are all unset in at least one mask.

    Free bits are assigned round-robin to the non-zero binary vectors of dimension `radius` + 1. Each vector defines a
    mask: `base_mask` plus the bits whose assigned vector has an odd dot product with it. Coverage is guaranteed because
    any `radius` vectors have a non-zero vector orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not bit & base_mask
    ]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            base_mask
            + sum(bit for bit, v in assignments if (v & vector).bit_count() % 2)
            for vector in vectors
        }
    )


def find_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct `fingerprint` values so that a path connects any two within `radius` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS} bits.")
    pending, masks, completed = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        entries = _refine_buckets(
            pending, {mask: covering_masks(radius, mask) for mask in masks}
        )
        # A bucket with at most `radius` free bits cannot be split, and holds at most 2 ** radius values.
        oversized = (
            entries.groupBy(_BUCKET_KEY)
            .count()
            .filter(col("count") > max(MAX_BUCKET, 2**radius))
        )
        oversized = scratch.checkpoint(oversized)
        if masks := oversized.agg(collect_set("mask")).first()[0]:
            with_counts = ManyToOne.measured(entries, oversized, _BUCKET_KEY).join(
                entries, oversized
            )
            pending = scratch.checkpoint(
                with_counts.filter("count IS NOT NULL").select("fingerprint", "mask")
            )
            entries = with_counts.filter("count IS NULL").drop("count")
        completed.append(entries)
    buckets = (
        reduce(DataFrame.union, completed)
        .repartition(*_BUCKET_KEY)
        .groupBy(_BUCKET_KEY)
    )
    candidates = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return candidates.select("members").mapInArrow(
        partial(_find_bucket_edges, radius=radius), EDGE_SCHEMA
    )


def _refine_buckets(
    entries: DataFrame, child_masks: Mapping[int, Sequence[int]]
) -> DataFrame:
    mask_map = create_map(
        *(lit(part) for pair in child_masks.items() for part in pair)
    ).cast("map<long, array<long>>")
    refined = entries.select(
        "fingerprint", explode(mask_map[col("mask")]).alias("mask")
    )
    return refined.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members pairwise, vectorized across buckets, and yield a spanning forest of the matches."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for rows in split_by_size(sizes**2, _COMPARISON_BATCH_SIZE):
            members = batch["members"][rows].flatten().to_numpy()
            positions = positions_in_runs(sizes[rows])
            indices = np.arange(len(members))
            left = []
            right = []
            for lag in range(1, sizes[rows].max()):
                indices = indices[positions[indices] >= lag]
                matches = indices[
                    np.bitwise_count(
                        (members[indices] ^ members[indices - lag]).view(np.uint64)
                    )
                    <= radius
                ]
                left.append(members[matches])
                right.append(members[matches - lag])
            yield merge_edges(np.concatenate(left), np.concatenate(right))


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each document's key, fingerprint and `keeper` (its component's canonical key, null for singletons)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    keyed = documents.select(
        *document_key(id_column, text_column), column(text_column).alias("text")
    )
    fingerprints = map_text_batches(
        keyed, "text", "fingerprint long", compute_fingerprints
    ).drop("text")
    fingerprints = scratch.materialize(fingerprints, "fingerprints")
    nulls_last = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(nulls_last).alias("first"), F.count("*").alias("documents")
    )
    nodes = scratch.checkpoint(nodes)

    roots = connected_components(
        find_fingerprint_edges(nodes, radius)
    ).withColumnRenamed("node", "fingerprint")
    nodes = join_lookup(nodes, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("documents").alias("size")
    )
    canonical_keys = join_lookup(
        nodes, components.filter("size > 1"), ["root"], "inner"
    ).select("fingerprint", "keeper")
    return join_lookup(fingerprints, canonical_keys, ["fingerprint"])
