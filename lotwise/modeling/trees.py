"""An additive ensemble of regression trees, stored as a table with one row per node.

Node 1 is the root of each tree. A row moves from node n to the right child, 2n + 1, if its `feature_name` value
exceeds `threshold` or, for a categorical split, is in `categories`, where NaN represents null. All other rows,
including those with a null or unknown feature, move to the left child, 2n. Traversal stops when that child does not
exist, and the tree predicts the last `node_value` reached.
"""

import itertools
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from lotwise.functions.columns import quoted, require_columns
from lotwise.operators.sizing import collect_bounded
from lotwise.workers import WorkerSingleton

PREDICTION_COLUMN = "prediction"
MAX_NODES = 5_000_000

# Maps each prediction column name to the feature overrides used to compute it.
Scenarios = Mapping[str, Mapping[str, Column]]
DEFAULT_SCENARIOS: Scenarios = {PREDICTION_COLUMN: {}}

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "node_no": pa.int64(),
        "feature_name": pa.string(),
        "threshold": pa.float64(),
        "node_value": pa.float64(),
        "categories": pa.list_(pa.float64()),
        "gain": pa.float64(),
    }
)
_OPTIONAL_COLUMNS = {"categories": "array<double>", "gain": "double"}


class TreeEnsemble:
    """A model's tree nodes. The node count is bounded by hyperparameters, not data size, and is checked on load."""

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes.cast(NODE_SCHEMA).sort_by(
            [("tree_id", "ascending"), ("node_no", "ascending")]
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "TreeEnsemble":
        """Load an ensemble from a node table. The `categories` and `gain` columns are optional."""
        nulls = {
            name: lit(None).cast(dtype)
            for name, dtype in _OPTIONAL_COLUMNS.items()
            if name not in table.columns
        }
        table = table.withColumns(nulls)
        require_columns(table, NODE_SCHEMA.names, "The tree model")
        return cls(
            collect_bounded(table.select(NODE_SCHEMA.names), MAX_NODES, "tree nodes")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame that `from_table` can load."""
        return spark.createDataFrame(self.nodes)

    def __len__(self) -> int:
        return len(pc.unique(self.nodes["tree_id"]))

    @cached_property
    def tested(self) -> list[str]:
        """Return the sorted names of the features used in at least one split."""
        return sorted(pc.unique(self.nodes["feature_name"]).drop_null().to_pylist())

    def first(self, count: int) -> "TreeEnsemble":
        """Return the ensemble truncated to its first `count` trees."""
        return TreeEnsemble(
            self.nodes.filter(
                pc.field("tree_id").isin(pc.unique(self.nodes["tree_id"])[:count])
            )
        )

    def predict(
        self, table: DataFrame, inputs: Sequence[str], scenarios: Scenarios
    ) -> DataFrame:
        """Add a column of summed tree predictions per scenario. Features not in `inputs` are treated as unknown.

        Thousands of nested conditions exceed Spark's codegen limits, so the trees are broadcast as flat arrays and
        evaluated in vectorised batches. A tree is evaluated only once if its features are equal across scenarios.
        """
        features = [name for name in inputs if name in self.tested]
        output_cols = list(scenarios)
        varying = [
            name
            for name in features
            if any(name in scenario for scenario in scenarios.values())
        ]
        shared = [name for name in features if name not in varying]
        nodes = self.nodes.drop_columns("gain")
        ensemble = WorkerSingleton(
            table.sparkSession, lambda: _flatten_trees(nodes, [*shared, *varying])
        )

        @arrow_udf("array<double>")
        def predict_batch(zero: pa.Array, *values: pa.Array) -> pa.Array:
            columns = np.array(
                [value.to_numpy(zero_copy_only=False) for value in (*values, zero)]
            )
            scenario_rows = len(shared) + np.arange(
                len(output_cols) * len(varying)
            ).reshape(len(output_cols), -1)
            layouts = [
                np.concatenate([np.arange(len(shared)), rows, [len(values)]])
                for rows in scenario_rows
            ]
            sums = _sum_tree_predictions(*ensemble.get(), columns, layouts)
            return pa.ListArray.from_arrays(
                np.arange(len(zero) + 1, dtype=np.int32) * len(output_cols),
                sums.T.ravel(),
            )

        cols = {name: expr(f"double({quoted(name)})") for name in features}
        overrides = [
            scenario.get(name, cols[name]).cast("double")
            for scenario in scenarios.values()
            for name in varying
        ]
        scored_df = table.withColumn(
            "_sums", predict_batch(lit(0.0), *map(cols.get, shared), *overrides)
        )
        return scored_df.withColumns(
            {name: col("_sums")[i] for i, name in enumerate(output_cols)}
        ).drop("_sums")


class _Tree:
    """A single tree stored as per-node arrays. Leaves point to themselves, and null features are passed as NaN."""

    def __init__(
        self, nodes: Sequence[dict], inputs: Mapping[str, int], levels: np.ndarray
    ):
        node_indices = {node["node_no"]: i for i, node in enumerate(nodes)}
        self.depth = max(node_indices).bit_length() - 1
        children = [
            node_indices.get(2 * node_no + branch, i)
            for node_no, i in node_indices.items()
            for branch in (0, 1)
        ]
        self.next = np.array(children)
        self.values = np.array([node["node_value"] for node in nodes])
        # Nodes without a known feature use a sentinel index one past the last feature and never branch right.
        self.inputs = np.array(
            [inputs.get(node["feature_name"], len(inputs)) for node in nodes]
        )
        self.thresholds = np.where(
            self.inputs < len(inputs), [node["threshold"] for node in nodes], np.inf
        )
        categories = [
            node["categories"] if node["feature_name"] in inputs else None
            for node in nodes
        ]
        self.has_categories = np.array([cats is not None for cats in categories])
        self.thresholds[self.has_categories] = np.inf
        # Each categorical split has a mask row with one flag per level code. Other nodes share the all-false first row.
        width = len(levels) + 1
        self.lines = self.has_categories.cumsum() * self.has_categories * width
        self.flag_count = self.lines.max() + width
        flag_idx = [
            start + _level_codes(np.array(cats), levels)
            for start, cats in zip(self.lines, categories)
            if cats
        ]
        self.raised = np.concatenate([np.zeros(0, int), *flag_idx])

    def predict(
        self, columns: np.ndarray, codes: np.ndarray, layout: np.ndarray
    ) -> np.ndarray:
        """Score a batch level by level. Feature i is row `layout[i]` of `columns`, or of `codes` if categorical."""
        row_idx = np.arange(columns.shape[1])
        feature_offsets = layout[self.inputs] * columns.shape[1]
        node_idx = np.zeros_like(row_idx)
        category_mask = np.zeros(self.flag_count, bool)
        category_mask[self.raised] = True
        for _ in range(self.depth):
            value_idx = feature_offsets.take(node_idx) + row_idx
            goes_right = columns.take(value_idx) > self.thresholds.take(node_idx)
            if len(self.raised):
                goes_right |= category_mask.take(
                    self.lines.take(node_idx) + codes.take(value_idx)
                )
            node_idx = self.next.take(2 * node_idx + goes_right)
        return self.values.take(node_idx)


def _level_codes(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return each value's index in sorted `levels`, or `len(levels)` if absent. Nulls map to the last level, inf."""
    values = np.fmin(values, np.inf)
    indices = levels.searchsorted(values)
    return np.where(levels.take(indices) == values, indices, len(levels))


def _flatten_trees(
    nodes: pa.Table, inputs: Sequence[str]
) -> tuple[list[_Tree], np.ndarray]:
    """Return the array-backed trees and the sorted category levels used in their splits."""
    levels = np.union1d(
        np.fmin(pc.list_flatten(nodes["categories"]).to_numpy(), np.inf), [np.inf]
    )
    rows = (node for batch in nodes.to_batches(10_000) for node in batch.to_pylist())
    feature_indices = {name: i for i, name in enumerate(inputs)}
    nodes_by_tree = itertools.groupby(rows, lambda node: node["tree_id"])
    return [
        _Tree(list(tree_nodes), feature_indices, levels)
        for _, tree_nodes in nodes_by_tree
    ], levels


def _sum_tree_predictions(
    trees: Sequence[_Tree],
    levels: np.ndarray,
    columns: np.ndarray,
    layouts: Sequence[np.ndarray],
) -> np.ndarray:
    """Return one row of summed predictions per scenario layout. Categories are encoded once for all trees."""
    is_categorical = np.zeros(len(layouts[0]), bool)
    codes = np.zeros(columns.shape, np.int32)
    for tree in trees:
        is_categorical[tree.inputs[tree.has_categories]] = True
    for row in np.unique(np.array(layouts)[:, is_categorical]):
        codes[row] = _level_codes(columns[row], levels)
    is_varying = np.zeros(len(layouts[0]), bool)
    for layout in layouts[1:]:
        for i in np.flatnonzero(layout != layouts[0]):
            is_varying[i] |= not np.array_equal(
                columns[layout[i]], columns[layouts[0][i]], equal_nan=True
            )
    predictions = np.zeros((len(layouts), columns.shape[1]))
    for tree in trees:
        layouts_to_score = layouts if is_varying[tree.inputs].any() else layouts[:1]
        predictions += [
            tree.predict(columns, codes, layout) for layout in layouts_to_score
        ]
    return predictions
