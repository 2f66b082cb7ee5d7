"""Language identification using a byte-level convolutional network trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substr,
    xxhash64,
)

from lotwise.functions.columns import column
from lotwise.llm.batches import flatten_bytes, map_text_batches
from lotwise.llm.byte_cnn import (
    PADDING,
    ByteNetwork,
    NetworkSettings,
    split_into_windows,
)
from lotwise.operators.sizing import collect_bounded
from lotwise.workers import WorkerSingleton

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
EXCERPT_CHARACTERS = 600

_LETTER = regex.compile(r"\p{L}")
_HASH_BUCKETS = 2**40


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: the sorted `languages` and the trained `network`, which is None if there are none."""

    languages: list[str]
    network: ByteNetwork | None
    settings: NetworkSettings

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_samples: int = 12_000,
        settings: NetworkSettings = NetworkSettings(),
        text_column: str = "text",
        label_column: str = "lang",
    ) -> "LanguageIdentifier":
        """Train on one excerpt from each of up to `max_samples` documents, roughly balanced across languages.

        Documents and excerpts are sampled by text hash, so row order does not matter and duplicates count once. Rows
        with a null label or no letters are excluded. If no rows remain, the model has no languages.
        """
        labelled = documents.select(
            column(text_column), column(label_column).cast("string")
        ).toDF("text", "lang")
        sample = _sample_excerpts(labelled.filter(col("lang").isNotNull()), max_samples)
        if not sample.num_rows:
            return cls([], None, settings)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, text_indices = split_into_windows(
            *flatten_bytes(sample["excerpt"].combine_chunks()), settings
        )
        letter_counts = _letter_counts(windows)
        labels = labels[text_indices]
        weights = letter_counts / np.bincount(labels, letter_counts)[labels]
        return cls(
            languages.tolist(),
            ByteNetwork.train(windows, labels, weights, len(languages), settings),
            settings,
        )

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the `lang_pred` and `score` (0 to 1) columns without a shuffle.

        The score is the language's mean probability over all windows of the text, weighted by letter count. Ties go
        to the language that sorts first. Null texts and texts with no letters get `und` with score 0, as do all texts
        if the model has no languages. Each row is classified independently, and all other columns are preserved.
        """
        model = WorkerSingleton(documents.sparkSession, lambda: self)
        schema = "lang_pred string, score double"
        return map_text_batches(
            documents, text_column, schema, lambda texts: model.get().identify(texts)
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.4, text_column: str = "text"
    ) -> DataFrame:
        """Drop documents that are classified as `und` or score below `min_score`. Remaining rows are unchanged."""
        scored = self.predict(
            documents.select(
                struct("*").alias("row"), column(text_column).alias("text")
            )
        )
        return scored.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        ).select("row.*")

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted languages and scores for a batch of texts given as bytes."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, text_indices = split_into_windows(*flatten_bytes(texts), self.settings)
        weighted_probs = (
            self.network.probabilities(windows) * _letter_counts(windows)[:, None]
        )
        votes = np.add.reduceat(
            weighted_probs, np.searchsorted(text_indices, np.arange(len(texts)))
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        has_letter = np.array(
            [
                bool(_LETTER.search(text.decode(errors="replace")))
                for text in texts.to_pylist()
            ]
        )
        return (
            np.where(
                has_letter, np.array(self.languages)[votes.argmax(axis=1)], UNDETERMINED
            ),
            scores * has_letter,
        )


def _letter_counts(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each window that may be part of a letter."""
    return (
        ((windows >= ord("a")) & (windows <= ord("z")))
        | ((windows >= 128) & (windows < PADDING))
    ).sum(axis=1)


def _sample_excerpts(labelled: DataFrame, max_samples: int) -> pa.Table:
    counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    ).to_pydict()
    fractions = [max_samples / len(counts["lang"]) / count for count in counts["count"]]
    fraction_by_lang = map_from_arrays(
        lit(counts["lang"]).cast("array<string>"), lit(fractions).cast("array<double>")
    )
    text_hash = xxhash64("text")
    priority = (
        pmod(text_hash, lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
        / fraction_by_lang[col("lang")]
    )
    start = 1 + pmod(
        text_hash, greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1))
    ).cast("int")
    excerpt = substr("text", start, lit(EXCERPT_CHARACTERS))
    return (
        labelled.select(priority.alias("priority"), "lang", excerpt.alias("excerpt"))
        .filter((col("priority") < 1) & col("excerpt").rlike(_LETTER.pattern))
        .distinct()
        .orderBy("priority", "lang", "excerpt")
        .limit(max_samples)
        .toArrow()
    )
