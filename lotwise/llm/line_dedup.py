"""Remove lines that are duplicated across many documents, such as menus and licence notices.

Text is split on line feeds. Each line is normalized to a key by stripping ASCII whitespace and lowercasing A to Z;
empty keys are never counted. Keys are shuffled as 128-bit hashes, not as line text. Their document frequencies are
stored in a sharded index, where each shard is a minimal perfect hash over a fingerprint array and a count array.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    explode,
    floor,
    get,
    lit,
    pmod,
    rand,
    sequence,
    size,
    split,
    transform,
)

from lotwise import scratch
from lotwise.functions.columns import quoted
from lotwise.llm.batches import (
    sizes_to_offsets,
    positions_in_runs,
    text_bytes,
    slice_text_batches,
    map_text_batches,
)
from lotwise.llm.perfect_hash import PerfectHash
from lotwise.llm.rows import DOCUMENT_KEY, join_document_results, document_key
from lotwise.operators.joins import ManyToOne
from lotwise.operators.sizing import TableSize
from lotwise.workers import WorkerSingleton

KEYS_PER_SHARD = 500_000
PROBES_PER_TASK = 2_000_000

_SHARD_SCHEMA = (
    "shard long, level_cells binary, words binary, fingerprints binary, counts binary"
)
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineIndex:
    """Index of each line key's document frequency, at about 12.5 bytes per key. `shards` has one row per shard."""

    shards: DataFrame
    shard_count: int
    min_documents: int

    @classmethod
    def build(
        cls, documents: DataFrame, min_documents: int = 1, text_column: str = "text"
    ) -> "LineIndex":
        """Count the documents per line key, and index the keys that occur in at least `min_documents` documents."""
        texts = documents.select(text_bytes(text_column).alias("text"))
        counts = (
            texts.mapInArrow(_distinct_keys, "high long, low long")
            .groupBy("high", "low")
            .count()
        )
        counts = scratch.checkpoint(counts.filter(col("count") >= min_documents))
        shard_count = max(1, math.ceil(counts.count() / KEYS_PER_SHARD))
        by_shard = counts.withColumn("shard", pmod("high", lit(shard_count))).groupBy(
            "shard"
        )
        shards = scratch.checkpoint(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA))
        return cls(shards, shard_count, min_documents)

    def remove_lines(
        self, documents: DataFrame, min_documents: int, text_column: str = "text"
    ) -> DataFrame:
        """Remove duplicate lines using this index's counts. See `remove_duplicate_lines` for the output.

        A small index is broadcast, which avoids a shuffle. Otherwise line hashes are shuffled to the shards.
        Both strategies give the same result.
        """
        if min_documents < max(1, self.min_documents):
            raise ValueError(
                f"The index only knows lines of at least {max(1, self.min_documents)} documents."
            )
        is_small = TableSize.measure(self.shards).fits_broadcast
        return (self._probe_in_place if is_small else self._probe_at_shards)(
            documents, min_documents, text_column
        )

    def _probe_in_place(
        self, documents: DataFrame, min_documents: int, text_column: str
    ) -> DataFrame:
        shard_rows = self.shards.toArrow().to_pylist()
        shard_count = self.shard_count
        shards = WorkerSingleton(
            documents.sparkSession,
            lambda: {row["shard"]: _Shard.read(row) for row in shard_rows},
        )

        def clean_batch(texts: pa.Array) -> list:
            doc_lines, n_lines, keys = _split_and_hash(texts)
            keep_mask = np.ones(len(keys), bool)
            shard_ids = keys[:, 0].view(np.int64) % shard_count
            for shard_id, shard in shards.get().items():
                in_shard = shard_ids == shard_id
                keep_mask[in_shard] = shard.counts_of(keys[in_shard]) < min_documents
            flags = keep_mask.tolist()
            bounds = pairwise(sizes_to_offsets(n_lines).tolist())
            kept_lines = [
                list(compress(lines, flags[start:stop]))
                for lines, (start, stop) in zip(doc_lines, bounds)
            ]
            cleaned_texts = pa.array(
                [b"\n".join(lines) for lines in kept_lines], pa.binary()
            ).view(pa.string())
            return [
                cleaned_texts,
                n_lines,
                n_lines - [len(lines) for lines in kept_lines],
            ]

        schema = f"{quoted(text_column)} string, n_lines long, n_dropped long"
        return map_text_batches(documents, text_column, schema, clean_batch)

    def _probe_at_shards(
        self, documents: DataFrame, min_documents: int, text_column: str
    ) -> DataFrame:
        def find_duplicate_lines(probes: pa.Table, shard: pa.Table) -> pa.Table:
            is_duplicate = np.zeros(probes.num_rows, bool)
            if shard.num_rows and probes.num_rows:
                is_duplicate = (
                    _Shard.read(shard.to_pylist()[0]).counts_of(
                        _keys_from_columns(probes)
                    )
                    >= min_documents
                )
            return probes.select([*DOCUMENT_KEY, "line"]).filter(is_duplicate)

        # The lines to drop depend only on the text, so a second hash of the text can serve as the document id.
        doc_id = crc32(text_bytes(text_column))
        texts = documents.select(
            *document_key(doc_id, text_column), text_bytes(text_column).alias("text")
        )
        probes, shards = self._in_lanes(texts)
        duplicate_lines = (
            probes.groupBy("shard", "lane")
            .cogroup(shards.groupBy("shard", "lane"))
            .applyInArrow(
                find_duplicate_lines, "doc_id long, text_hash long, line long"
            )
            .groupBy(DOCUMENT_KEY)
            .agg(collect_set(col("line").cast("int")).alias("dropped"))
        )
        dropped_indices = coalesce("dropped", F.array().cast("array<int>"))
        kept_indices = array_except(
            sequence(lit(0), size("lines") - 1), dropped_indices
        )
        kept_lines = transform(kept_indices, lambda index: get("lines", index))
        cleaned_row = (
            col("row")
            .withField(quoted(text_column), array_join(kept_lines, "\n"))
            .withField("n_lines", size("lines").cast("long"))
            .withField("n_dropped", size(dropped_indices).cast("long"))
        )
        lines = split(coalesce(col("row")[text_column], lit("")), "\n")
        joined = join_document_results(
            documents, duplicate_lines, doc_id, text_column
        ).withColumn("lines", lines)
        return joined.select(cleaned_row.alias("row")).select("row.*")

    def _in_lanes(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt each shard's probes in proportion to its load to limit skew, and replicate the shard per salt value."""
        probes = texts.mapInArrow(
            _emit_lookup_keys,
            "doc_id long, text_hash long, line long, high long, low long",
        )
        probes = probes.withColumns(
            {
                "shard": pmod("high", lit(self.shard_count)),
                "draw": rand(0).cast("float"),
            }
        )
        probes = scratch.materialize(probes, "line-probes")
        fanout = scratch.checkpoint(
            probes.groupBy("shard").agg(
                ceil(count("*") / PROBES_PER_TASK).alias("lanes")
            )
        )
        salt = floor(col("draw") * col("lanes")) % col("lanes")
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        return (
            ManyToOne.measured(probes, fanout, ["shard"])
            .join(probes, fanout)
            .withColumn("lane", salt)
            .drop("lanes"),
            self.shards.join(fanout, "shard")
            .withColumn("lane", all_salts)
            .drop("lanes"),
        )


def remove_duplicate_lines(
    documents: DataFrame, min_documents: int = 10, text_column: str = "text"
) -> DataFrame:
    """Remove every line whose key occurs in at least `min_documents` documents.

    The text column holds the remaining lines, unchanged. `n_lines` (before removal) and `n_dropped` are added,
    overwriting any input columns with those names; all other columns pass through.

    A null or empty text counts as one empty line and yields an empty string. So does the output for a text with all
    lines removed. Each row is a document, so duplicate rows all count; a line repeated within a document counts once.
    Empty input returns an empty DataFrame.
    """
    return LineIndex.build(documents, min_documents, text_column).remove_lines(
        documents, min_documents, text_column
    )


@dataclass(frozen=True)
class _Shard:
    places: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, row: Mapping[str, bytes]) -> "_Shard":
        mphf = PerfectHash.of(
            np.frombuffer(row["level_cells"], np.int64),
            np.frombuffer(row["words"], np.uint64),
        )
        return cls(
            mphf,
            np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(row["counts"], np.uint32),
        )

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's document count. Keys missing from the index fail the fingerprint check and get 0."""
        slots = self.places.slots(keys)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == keys[:, 1]),
            self.counts[slots],
            0,
        )


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _keys_from_columns(rows)
    mphf = PerfectHash.build(keys)
    slot_order = np.argsort(mphf.slots(keys))
    arrays = {
        "level_cells": mphf.level_cells,
        "words": mphf.words,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(rows["count"].to_numpy(), _MAX_COUNT).astype(np.uint32)[
            slot_order
        ],
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _hash(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64
    ).reshape(-1, 2)


def _keys_from_columns(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _keys_to_columns(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"high": keys[:, 0].astype(np.int64), "low": keys[:, 1].astype(np.int64)}


def _split_and_hash(
    texts: pa.Array,
) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Return the lines of each text, the line count per text, and a flat array of all line key hashes."""
    doc_lines = [text.split(b"\n") for text in texts.to_pylist()]
    keys = _hash(line.strip().lower() for line in chain.from_iterable(doc_lines))
    return doc_lines, np.array([len(lines) for lines in doc_lines], np.int64), keys


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slice_text_batches(batches):
        keys = (
            set(map(bytes.strip, text.lower().split(b"\n"))) - {b""}
            for text in rows["text"].to_pylist()
        )
        yield pa.record_batch(_keys_to_columns(_hash(chain.from_iterable(keys))))


def _emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slice_text_batches(batches):
        _, n_lines, keys = _split_and_hash(rows["text"])
        doc_keys = {
            name: np.repeat(rows[name].to_numpy(), n_lines) for name in DOCUMENT_KEY
        }
        yield pa.record_batch(
            {**doc_keys, "line": positions_in_runs(n_lines), **_keys_to_columns(keys)}
        )
