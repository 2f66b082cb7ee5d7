"""Benchmark decontamination: find benchmark passages in training documents and remove the passages or the documents.

A word is a run of digits, ASCII letters in either case, and non-ASCII characters. Each document position is first
checked against a broadcast set of window prefix hashes. Only matching positions have their window text materialised,
checked against the full-window hashes, and finally compared with the benchmark text, so hash collisions cannot cause
false matches. Everything runs as native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lotwise import scratch
from lotwise.functions.columns import column, quoted
from lotwise.functions.text import ascii_lower
from lotwise.llm.hash_set import prefilter_by_hash
from lotwise.llm.rows import DOCUMENT_KEY, join_document_results, document_key
from lotwise.operators.joins import ManyToOne

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# The first pass hashes only a window's prefix. Five words are nearly as selective as thirteen, and cheaper to hash.
_HASH_PREFIX_WORDS = 5


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the words in each document that match a window of any `benchmark` item (`item_id`, `text`).

    A window is an n-gram of `window` words, or the whole item if it is shorter. The result has `doc_id`, `text_hash`,
    `n_words`, `n_hit`, the sorted `item_ids`, the matched `spans` (1-based `first` and `last` word positions), and
    `contaminated`, which is true if any word matches and the matched fraction is at least 1 / `threshold_denominator`.

    Null and empty texts have no words, in either input. Every input row produces one output row, regardless of its
    id. Duplicate items count once; an item with a null id still matches but is omitted from `item_ids`. Other columns
    are ignored. An empty benchmark matches nothing, and an empty `documents` DataFrame gives an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    windows = scratch.checkpoint(_benchmark_windows(benchmark, window))
    # Count duplicate rows per partition, which avoids skew and is deterministic across task retries.
    group_key = struct(
        *document_key(id_column, text_column), spark_partition_id().alias("partition")
    )
    candidates = _find_candidate_windows(
        documents.select(group_key.alias("document"), _words(text_column)), windows
    )
    verified = ManyToOne.measured(candidates, windows, ["window"]).join(
        candidates, windows
    )

    matched_positions = sequence("start", col("start") + col("length") - 1)
    overlaps = verified.groupBy("document", "n_words").agg(
        _sorted_union(matched_positions).alias("hit"),
        _sorted_union(col("item_ids")).alias("item_ids"),
        count_if(col("start") == 0).alias("copies"),
    )
    n_hit = size("hit").cast("long")
    return overlaps.withColumn("copy", _explode_range(1, col("copies"))).select(
        *(col("document")[name].alias(name) for name in DOCUMENT_KEY),
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        _consecutive_runs(col("hit")).alias("spans"),
        ((n_hit > 0) & (threshold_denominator * n_hit >= col("n_words"))).alias(
            "contaminated"
        ),
    )


def remove_contaminated_documents(
    documents: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that `find_overlaps` flagged as contaminated, preserving the rest and their duplicates."""
    contaminated = (
        overlaps.filter("contaminated").select(*DOCUMENT_KEY, "contaminated").distinct()
    )
    return (
        join_document_results(documents, contaminated, id_column, text_column)
        .filter("contaminated IS NULL")
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each matched word and its trailing separators. Everything else, including nulls, is unchanged."""
    spans = overlaps.filter("n_hit > 0").select(*DOCUMENT_KEY, "spans").distinct()
    text = col("row")[text_column]
    # The first piece holds any leading separators; piece n + 1 is word n with its trailing separators.
    prefix = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    pieces = array_prepend(
        regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0), prefix
    )
    clean_segments = zip_with(
        array_prepend("spans.last", 0),
        array_append("spans.first", size("pieces")),
        lambda prev_end, next_start: F.slice(
            "pieces", prev_end + 2, next_start - prev_end - 1
        ),
    )
    cleaned_text = concat(col("pieces")[0], array_join(flatten(clean_segments), ""))
    return (
        join_document_results(documents, spans, id_column, text_column)
        .withColumn("pieces", when(col("spans").isNotNull(), pieces))
        .select(
            col("row")
            .withField(quoted(text_column), coalesce(cleaned_text, text))
            .alias("row")
        )
        .select("row.*")
    )


def _words(text_column: str) -> Column:
    text = ascii_lower(coalesce(column(text_column), lit("")))
    return regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _explode_range(first: int, last: Column) -> Column:
    return explode(sequence(lit(first), greatest(last, lit(first))))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct `window` as text, with its `length` in words and the `item_ids` that contain it."""
    words = F.slice("words", col("start"), window)
    return (
        benchmark.select("item_id", _words("text"))
        .filter(size("words") > 0)
        .withColumn("start", _explode_range(1, size("words") - window + 1))
        .groupBy(array_join(words, " ").alias("window"), size(words).alias("length"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the document windows that may match the benchmark, plus one sentinel row per document with `start` 0."""
    lengths = sorted(windows.agg(collect_set("length")).first()[0])
    # Scan each prefix width separately so that one short item does not reduce the selectivity of all other probes.
    widths = sorted({min(length, _HASH_PREFIX_WORDS) for length in lengths}) or [
        _HASH_PREFIX_WORDS
    ]
    start, width = col("start"), col("width")
    positions = (
        documents.withColumn("width", explode(lit(widths)))
        .withColumn("start", _explode_range(0, size("words")))
        .filter((start > 0) | (width == widths[0]))
    )
    prefix_hashes = windows.select(
        _prefix_hash(split("window", " "), lit(1), col("length")).alias("hash")
    )
    positions = prefilter_by_hash(
        positions,
        when(start > 0, _prefix_hash(col("words"), start, width)),
        prefix_hashes,
    )

    long_lengths = lit(
        [length for length in lengths if length >= _HASH_PREFIX_WORDS]
    ).cast("array<int>")
    candidate_lengths = when(width < _HASH_PREFIX_WORDS, array(width)).otherwise(
        long_lengths
    )
    candidates = positions.withColumn(
        "length", explode_outer(when(start > 0, candidate_lengths))
    ).select(
        "document",
        size("words").cast("long").alias("n_words"),
        "start",
        array_join(F.slice("words", start, col("length")), " ").alias("window"),
    )
    window_hash = xxhash64("window")
    return prefilter_by_hash(
        candidates,
        when(start > 0, window_hash),
        windows.select(window_hash.alias("hash")),
    )


def _prefix_hash(words: Column, start: Column, width: Column) -> Column:
    """Hash `width` words beginning at `start`, capped at `_HASH_PREFIX_WORDS`."""
    return xxhash64(
        *(
            when(width > offset, get(words, start + offset - 1))
            for offset in range(_HASH_PREFIX_WORDS)
        )
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _consecutive_runs(positions: Column) -> Column:
    """Collapse sorted positions into inclusive (`first`, `last`) ranges of consecutive values."""
    starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
