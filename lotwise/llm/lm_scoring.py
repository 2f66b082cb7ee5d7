"""Score documents with a maximum-entropy language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Exact counts of all training
tokens are stored in a table that grows with the corpus. To bound the model's size, only the most frequent short tokens
get their own ids. All others share one rare-token id, whose probability is split among them by their counts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from lotwise import scratch
from lotwise.functions.columns import column
from lotwise.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    text_bytes,
    slice_text_batches,
    map_text_batches,
)
from lotwise.llm.maxent import CLASS_SIZE, MaxEntModel, WordClasses
from lotwise.llm.word_index import WordIndex, count_words
from lotwise.operators.joins import ManyToOne
from lotwise.workers import WorkerSingleton

_RARE_TOKEN_ID = 0
_MAX_WORD_BYTES = 64
_GRADIENT_SHARDS = 64
# Maximum number of partial counts merged at each node of the tree aggregation.
_FAN_IN = 512
# Counting benefits from large slices that merge more duplicates; the model from arrays that fit in the CPU cache.
_COUNTING_SLICE_BYTES = 5 * 1024 * 1024
_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    Training runs for one epoch: documents are split by hash into `steps` batches, with one gradient update per batch.
    `damping` is the feature count at which a weight update is half its undamped size.
    """

    max_words: int = 2**18
    table_bits: int = 17
    features: Sequence[Sequence[int]] = ((1,), (1, 2), (2,))
    steps: int = 4
    learning_rate: float = 0.6
    damping: float = 8.0
    tokens_per_task: int = 5_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained `model`, its vocabulary (`words`, with ids from 1, and their counts), and all token `counts`."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    words: pa.Array
    word_counts: np.ndarray
    model: MaxEntModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        text_column: str = "text",
    ) -> "LanguageModel":
        """Train on all of `documents`. Null text is treated as empty, and duplicate rows all count."""
        texts = documents.select(text_bytes(text_column).alias("text"))
        # Tasks already pre-aggregate their counts, so repartition first to skip Spark's map-side aggregation.
        counts = texts.mapInArrow(
            _count_tokens, "token binary, count long"
        ).repartition("token")
        counts = scratch.materialize(
            counts.groupBy("token").agg(F.sum("count").alias("count")), "token-counts"
        )
        # Safe to collect: N tokens have at most sqrt(2 N) distinct counts.
        histogram = (
            counts.groupBy(col("count").alias("value"))
            .count()
            .toArrow()
            .sort_by([("value", "descending")])
        )
        freqs = histogram["value"].to_numpy()
        bin_sizes = histogram["count"].to_numpy()
        count_cutoff = int(
            freqs[np.cumsum(bin_sizes) > settings.max_words].max(initial=1)
        )
        is_frequent = (col("count") > count_cutoff) & (
            length("token") <= _MAX_WORD_BYTES
        )
        vocab = (
            counts.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("token", "ascending")])
        )
        n_tokens = int(freqs @ bin_sizes)
        n_distinct = int(bin_sizes.sum())
        word_counts = vocab["count"].to_numpy()

        classes = WordClasses.by_frequency(
            _smooth_counts(word_counts, n_tokens, n_distinct)
        )
        model = MaxEntModel(
            classes,
            settings.features,
            np.zeros((2**settings.table_bits, CLASS_SIZE), np.float32),
        )
        unigram_model = cls(
            counts,
            n_tokens,
            n_distinct,
            vocab["token"].combine_chunks(),
            word_counts,
            model,
        )
        return unigram_model._trained(texts, settings)

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` for every document.

        Both scores are log10 probabilities of the whole text: `base_score` from add-one smoothed unigram counts, and
        `score` from the model. A null or empty text has only the end token. Every input row yields one output row,
        regardless of its id, and other columns are ignored. A model trained on no documents has no known tokens and
        scores every text 0.
        """
        frequencies = _smooth_counts(
            self.word_counts, self.train_tokens, self.distinct_tokens
        )
        shared = self._shared(np.log10(frequencies / frequencies.sum()))
        texts = documents.select(
            column(id_column).alias("doc_id"), column(text_column).alias("text")
        )
        schema = "n_tokens long, base_score double, score double, rare array<binary>"
        scored = map_text_batches(
            texts,
            "text",
            schema,
            lambda batch: _score_texts(batch, *shared.get()),
            _SLICE_BYTES,
        )
        scored = scratch.materialize(
            scored.drop("text").withColumn("row", monotonically_increasing_id()),
            "scores",
        )

        rare_tokens = scored.select("row", explode("rare").alias("token"))
        rare_counts = ManyToOne.shuffled(rare_tokens, ["token"]).join(
            rare_tokens, self.counts, "inner"
        )
        log_count = log10(col("count") + 1)
        rare_stats = rare_counts.groupBy("row").agg(
            count("*").alias("known"), F.sum(log_count).alias("logs")
        )
        rare_log_prob = coalesce("logs", lit(0.0)) - col("n_rare") * math.log10(
            frequencies[_RARE_TOKEN_ID]
        )
        joined = (
            scored.withColumn("n_rare", size("rare"))
            .drop("rare")
            .join(rare_stats, "row", "left")
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + coalesce("known", lit(0))).alias(
                "n_known"
            ),
            (col("base_score") + rare_log_prob).alias("base_score"),
            (col("score") + rare_log_prob).alias("score"),
        )

    def _shared(self, *extra_arrays: np.ndarray) -> WorkerSingleton:
        words, model = self.words, self.model
        return WorkerSingleton(
            self.counts.sparkSession, lambda: (WordIndex(words), model, *extra_arrays)
        )

    def _trained(self, texts: DataFrame, settings: TrainingSettings) -> "LanguageModel":
        """Apply one gradient update per batch, scaling each weight's step by its cumulative feature counts."""
        n_tasks = max(
            1, math.ceil(self.train_tokens / settings.steps / settings.tokens_per_task)
        )
        current = self
        cumulative_counts = np.full_like(self.model.weights, settings.damping)
        for step in range(settings.steps):
            batch = texts.filter(pmod(xxhash64("text"), lit(settings.steps)) == step)
            observed, expected = current._feature_counts(batch, n_tasks)
            cumulative_counts += (observed + expected) / 2
            weights = (
                current.model.weights
                + settings.learning_rate * (observed - expected) / cumulative_counts
            )
            current = replace(current, model=replace(current.model, weights=weights))
        return current

    def _feature_counts(self, texts: DataFrame, n_tasks: int) -> np.ndarray:
        """Tree-aggregate feature counts per shard on the executors, so the driver collects only the totals."""
        schema = "shard long, task long, counts binary"
        partials = texts.coalesce(n_tasks).mapInArrow(
            partial(_partition_feature_counts, shared=self._shared()), schema
        )
        while n_tasks > 1:
            n_tasks = math.ceil(n_tasks / _FAN_IN)
            repartitioned = partials.withColumn(
                "task", col("task") % n_tasks
            ).repartition("shard", "task")
            partials = repartitioned.sortWithinPartitions("shard", "task").mapInArrow(
                _sum_shards, schema
            )
        totals = np.zeros((2, *self.model.weights.shape), np.float32)
        for row in partials.toArrow().to_pylist():
            totals.reshape(_GRADIENT_SHARDS, -1)[row["shard"]] = np.frombuffer(
                row["counts"], np.float32
            )
        return totals


def _smooth_counts(
    word_counts: np.ndarray, n_tokens: int, n_distinct: int
) -> np.ndarray:
    """Return add-one smoothed counts for all ids. Id 0 covers all rare tokens plus the unknown token."""
    return np.concatenate(
        [[n_tokens + n_distinct + 1 - (word_counts + 1).sum()], word_counts + 1]
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count per text. The end token is the empty string."""
    data, offsets = flatten_bytes(texts)
    non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    mid_word = np.pad(non_space[:-1] & non_space[1:], 1)[: len(data) + 1]
    mid_word[offsets] = False
    starts = np.flatnonzero(non_space & ~mid_word[:-1])
    ends = np.flatnonzero(non_space & ~mid_word[1:])
    word_offsets = np.searchsorted(starts, offsets)
    token_sizes = np.insert(ends - starts + 1, word_offsets[1:], 0)
    token_bytes = np.frombuffer(
        data.tobytes().lower().translate(None, b" \t\n\v\f\r"), np.uint8
    )
    return (
        to_binary_array(token_bytes, sizes_to_offsets(token_sizes)),
        np.diff(word_offsets) + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            count_words(_tokenize(rows["text"])[0])
            for rows in slice_text_batches([batch], _COUNTING_SLICE_BYTES)
        ]
        totals = (
            pa.concat_tables(counts)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _partition_feature_counts(
    batches: Iterator[pa.RecordBatch], shared: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    word_index, model = shared.get()
    totals = np.zeros((2, *model.weights.shape), np.uint32)
    for rows in slice_text_batches(batches, _SLICE_BYTES):
        tokens, text_sizes = _tokenize(rows["text"])
        model.add_feature_counts(word_index.numbers(tokens), text_sizes, totals)
    for shard_id, counts in enumerate(totals.reshape(_GRADIENT_SHARDS, -1)):
        yield _shard_row(shard_id, TaskContext.get().partitionId(), counts)


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (shard_id, task_id), group in groupby(rows, itemgetter("shard", "task")):
        yield _shard_row(
            shard_id,
            task_id,
            sum(np.frombuffer(r["counts"], np.float32).astype(float) for r in group),
        )


def _shard_row(shard: int, task: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": [shard],
            "task": [task],
            "counts": [counts.astype(np.float32).tobytes()],
        }
    )


def _score_texts(
    texts: pa.Array,
    word_index: WordIndex,
    model: MaxEntModel,
    unigram_log_probs: np.ndarray,
) -> list:
    """Score texts by token id, and list their rare tokens so the caller can add each one's conditional probability."""
    tokens, text_sizes = _tokenize(texts)
    ids = word_index.numbers(tokens)
    offsets = sizes_to_offsets(text_sizes)
    rare_indices = np.flatnonzero(ids == _RARE_TOKEN_ID)
    rare_tokens = tokens.take(rare_indices).cast(pa.binary())
    return [
        text_sizes,
        np.add.reduceat(unigram_log_probs[ids], offsets[:-1]),
        np.add.reduceat(model.log_probabilities(ids, text_sizes), offsets[:-1])
        / math.log(10),
        pa.ListArray.from_arrays(
            pa.array(np.searchsorted(rare_indices, offsets), pa.int32()), rare_tokens
        ),
    ]
