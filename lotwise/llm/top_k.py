"""Exact top-k inner product search between two tables of integer vectors.

Queries and data are partitioned into bounded-size blocks of nearby vectors, and each row is replicated only to the
blocks that its cell's bounds cannot prune. Each block pair is searched in one task with two cover trees, and the
results are merged per query. Large groups of identical vectors are spread over several blocks to avoid task skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from lotwise.functions.columns import ColumnOrName, column
from lotwise.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from lotwise.llm.vector_cells import Blocks, Cells, as_matrix, sample_centres

# Vector components per block: 32,768 data rows or 8,192 queries at 64 dimensions.
DATA_BLOCK_COMPONENTS = 2**21
QUERY_BLOCK_COMPONENTS = 2**19

# Below this squared norm, inner products cannot overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_BLOCK_PAIR_KEY = ["query_block", "data_block"]


def quantize(vector: ColumnOrName, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x).

    Return null if the vector is null, has a null or non-finite component, or has a norm large enough that its inner
    products could overflow.
    """
    scaled = transform(column(vector), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return up to `k` top-scoring rows of `data` per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties go to the smaller id, and rows with the same id as the query are excluded. Rows with a null id, vector or
    vector component are dropped. Shorter vectors, including empty ones, are zero-padded. Duplicate data rows are
    separate candidates. Queries are deduplicated, but different query vectors that share an id are ranked separately.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df = (
        _filter_valid_vectors(queries, id_column, vector_column)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )
    query_df, data_df = _partition_by_block_pair(
        query_df, _filter_valid_vectors(data, id_column, vector_column), k
    )

    def search(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        return _search_blocks(query_rows, data_rows, k)

    schema = "query_id long, variant long, vec_id long, score long"
    candidates = (
        query_df.groupBy(_BLOCK_PAIR_KEY)
        .cogroup(data_df.groupBy(_BLOCK_PAIR_KEY))
        .applyInArrow(search, schema)
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = df.select(
        column(id_column).cast("long"), column(vector_column).cast("array<long>")
    )
    vectors = typed.toDF("id", "vector")
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _partition_by_block_pair(
    queries: DataFrame, data: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides by block pair. A query shares exactly one pair with each of its top `k` rows."""
    cores = data.sparkSession.sparkContext.defaultParallelism
    centres = sample_centres(data)
    query_blocks = Blocks.of(
        Cells.around(centres, queries), "query_block", QUERY_BLOCK_COMPONENTS
    )
    data_blocks = Blocks.of(
        Cells.around(centres, data),
        "data_block",
        DATA_BLOCK_COMPONENTS,
        math.ceil(cores / query_blocks.count),
    )
    max_rows_per_id = (
        data_blocks.cells.rows.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    )
    candidate_mask = query_blocks.cells.reach(data_blocks.cells, k + max_rows_per_id)
    # Set the partition count explicitly, since the search costs far more than its input size suggests.
    num_partitions = min(4 * query_blocks.count * data_blocks.count, 64 * cores)
    sides = query_blocks.sent_to(data_blocks, candidate_mask), data_blocks.sent_to(
        query_blocks, candidate_mask.T
    )
    return tuple(side.repartition(num_partitions, *_BLOCK_PAIR_KEY) for side in sides)


def _search_blocks(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "variant", "vec_id", "score"]
    if not queries.num_rows or not data.num_rows:
        return pa.table([np.zeros(0, np.int64)] * len(names), names)
    dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, data)
    )
    query_tree, data_tree = (
        CoverTree.build(as_matrix(table["vector"], dimensions))
        for table in (queries, data)
    )
    top_k = DualTreeSearch(
        query_tree, queries["id"].to_numpy(), data_tree, data["id"].to_numpy(), k
    )
    has_score = top_k.scores != NO_SCORE
    query_indices = np.repeat(query_tree.order, has_score.sum(axis=1))
    query_columns = [queries[name].take(query_indices) for name in ("id", "variant")]
    return pa.table(
        [*query_columns, top_k.ids[has_score], top_k.scores[has_score]], names
    )
