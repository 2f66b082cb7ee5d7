"""Extract article text from web pages using per-host wrapper induction.

Inference never shuffles raw HTML. Each task pre-aggregates pages with identical structure. A host's distinct structures
are then merged in two stages, first within salt buckets and then across them. A deterministic merge order makes the
wrappers independent of row order.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.functions.columns import column
from lotwise.llm.batches import text_bytes, slice_text_batches
from lotwise.llm.html_tokens import tokenize
from lotwise.llm.main_text import find_main_blocks
from lotwise.llm.url_filter import split_url
from lotwise.llm.wrappers import Term, build_page_wrapper
from lotwise.operators.joins import join_lookup

SALT_BUCKETS_PER_HOST = 64
# Wrappers are pruned to this many of their most common terms. Pages fall back to their own terms for the rest.
MAX_WRAPPER_TERMS = 2000

_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "part": pa.int64(), "wrapper": pa.binary()}
)
_ROW_BATCH_SIZE = 500


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return one serialized `wrapper` per `host`, inferred from all its pages. Deserialize it with `read_wrapper`."""
    host_pages = pages.select(
        _extract_host(url_column), text_bytes(html_column).alias("text")
    )
    structures = host_pages.mapInArrow(
        _aggregate_by_structure, from_arrow_schema(_PARTIAL_WRAPPER_SCHEMA)
    )
    bucket_wrappers = _merge_partial_wrappers(
        structures.withColumn("lane", pmod("part", lit(SALT_BUCKETS_PER_HOST)))
    )
    return _merge_partial_wrappers(bucket_wrappers.withColumn("lane", lit(0))).drop(
        "part"
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's article blocks, space-joined in page order with HTML entities decoded.

    If `wrappers` from an earlier crawl are not provided, they are inferred from `pages`. A page with an unknown host
    or layout falls back to its own wrapper, so it is still fully extracted. Null or empty HTML yields empty text, and
    URLs that are null or have no host are grouped as one host. Duplicate pages get the same text. Ties between
    candidate containers go to the first. All rows and columns are preserved, except that an existing `text` column
    is replaced.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_column, html_column)
    joined = join_lookup(
        pages.select(struct("*").alias("row"), _extract_host(url_column)),
        wrappers,
        ["host"],
    )
    text = arrow_udf(_extract_articles, "string").asNondeterministic()(
        text_bytes(col("row")[html_column]), "wrapper"
    )
    extracted = joined.select("row", text.alias("text"))
    return extracted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def read_wrapper(stored: bytes) -> Term:
    """Deserialize a wrapper from zlib-compressed JSON."""
    return Term.from_list(json.loads(zlib.decompress(stored)))


def _extract_host(url_column: str) -> Column:
    return split_url(column(url_column))[0].alias("host")


def _parse_page(page: bytes) -> tuple[Term, list[str]]:
    return build_page_wrapper(tokenize(page.decode(errors="replace")))


def _serialize_wrappers(
    wrappers: Iterable[tuple[Sequence, Term]],
) -> Iterator[pa.RecordBatch]:
    rows = []
    for (host, part), wrapper in wrappers:
        rows.append(
            {
                "host": host,
                "part": part,
                "wrapper": zlib.compress(json.dumps(wrapper.to_list()).encode(), 1),
            }
        )
        if len(rows) == _ROW_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(rows, _PARTIAL_WRAPPER_SCHEMA)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _PARTIAL_WRAPPER_SCHEMA)


def _aggregate_by_structure(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate page wrappers by host and structure. `part` is a hash of the structure."""
    wrappers_by_key: dict[tuple[str, int], Term] = {}
    for pages in slice_text_batches(batches):
        for host, page in zip(pages["host"].to_pylist(), pages["text"].to_pylist()):
            wrapper, _ = _parse_page(page)
            key = (host, xxhash.xxh3_64_intdigest(wrapper.structure().encode()) >> 1)
            if wrappers_by_key.setdefault(key, wrapper) is not wrapper:
                wrappers_by_key[key].generalise(wrapper)
        if len(wrappers_by_key) > _ROW_BATCH_SIZE:
            yield from _serialize_wrappers(wrappers_by_key.items())
            wrappers_by_key = {}
    yield from _serialize_wrappers(wrappers_by_key.items())


def _merge_partial_wrappers(parts: DataFrame) -> DataFrame:
    """Merge the wrappers of each host and salt bucket (`lane`) in order. The bucket becomes the output `part`."""
    ordered = parts.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "part"
    )
    return ordered.mapInArrow(
        lambda batches: _serialize_wrappers(_merge_wrapper_groups(batches)),
        from_arrow_schema(_PARTIAL_WRAPPER_SCHEMA),
    )


def _merge_wrapper_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Sequence, Term]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, bucket_rows in groupby(rows, itemgetter("host", "lane")):
        merged = None
        for _, part_rows in groupby(bucket_rows, itemgetter("part")):
            for row in part_rows:
                if merged is None:
                    merged = read_wrapper(row["wrapper"])
                else:
                    merged.generalise(read_wrapper(row["wrapper"]))
            merged.prune(MAX_WRAPPER_TERMS)
        yield key, merged


def _extract_articles(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    read_cached = lru_cache(256)(read_wrapper)

    def extract_article(page: bytes, wrapper: bytes | None) -> str:
        page_wrapper, blocks = _parse_page(page)
        return " ".join(
            blocks[i]
            for i in find_main_blocks(
                page_wrapper, read_cached(wrapper) if wrapper else None
            )
        )

    for pages in slice_text_batches(
        pa.record_batch(list(columns), ["text", "wrapper"]) for columns in batches
    ):
        yield pa.array(
            map(
                extract_article, pages["text"].to_pylist(), pages["wrapper"].to_pylist()
            ),
            pa.string(),
        )
