"""Scoring and persistence for a fitted regressor and its preprocessing state."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwise.functions.columns import require_columns
from lotwise.modeling.inputs import ModelInputs
from lotwise.modeling.parameters import Parameters
from lotwise.modeling.trees import DEFAULT_SCENARIOS, Scenarios, TreeEnsemble
from lotwise.operators.target_encoding import TargetEncoding
from lotwise.sources.store import VersionedOutput


def tree_inputs(inputs: ModelInputs, encoding: TargetEncoding | None) -> list[str]:
    """Return the feature column names for the trees, substituting target-encoded columns where applicable."""
    return [
        f"{name}_encoded" if encoding and name in encoding.names else name
        for name in inputs.names
    ]


@dataclass(frozen=True)
class Regressor:
    """A fitted boosted tree model. Missing numeric values sort lowest, and unseen categories are supported."""

    parameters: Parameters
    inputs: ModelInputs
    trees: TreeEnsemble
    encoding: TargetEncoding | None = None

    def predict(
        self, df: DataFrame, scenarios: Scenarios = DEFAULT_SCENARIOS
    ) -> DataFrame:
        """Add `prediction`, or one column per scenario. `df` must contain every feature that is not overridden."""
        for overrides in scenarios.values():
            require_columns(
                df,
                [name for name in self.inputs.names if name not in overrides],
                "The table to score",
            )
        feature_cols = tree_inputs(self.inputs, self.encoding)
        encoded_df = self.encoding.apply(df) if self.encoding else df
        return self.trees.predict(encoded_df, feature_cols, scenarios).drop(
            *set(feature_cols) - set(df.columns)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances ranked by split count, with each feature's share of the total gain."""
        split_stats = (
            self.trees.nodes.to_pandas()
            .groupby("feature_name")["gain"]
            .agg(["size", "sum"])
        )
        split_stats = split_stats.reindex(
            tree_inputs(self.inputs, self.encoding), fill_value=0
        )
        ranked = pa.table(
            {
                "feature_name": self.inputs.names,
                "split_count": split_stats["size"].to_numpy("int64"),
                "gain_share": split_stats["sum"].to_numpy(float)
                / (split_stats["sum"].sum() or 1.0),
            }
        ).sort_by([("split_count", "descending"), ("feature_name", "ascending")])
        ranks = pa.array(range(1, ranked.num_rows + 1), pa.int32())
        return spark.createDataFrame(ranked.append_column("importance_rank", ranks))

    def save(self, spark: SparkSession, path: str, **measures: float | None) -> None:
        """Save the trees, importances, category statistics, feature order, parameters and any metrics in `measures`."""
        metadata = {
            "parameters": asdict(self.parameters),
            "inputs": asdict(self.inputs),
            "measures": measures,
        }
        with VersionedOutput(spark, path).publish(**metadata) as version:
            self.trees.to_table(spark).coalesce(1).write.parquet(
                f"{version.folder}/nodes"
            )
            self.importances(spark).coalesce(1).write.parquet(
                f"{version.folder}/importances"
            )
            if self.encoding:
                self.encoding.levels.write.parquet(
                    f"{version.folder}/category_statistics"
                )
                version.notes["prior"] = self.encoding.prior

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Regressor":
        """Load a model written by `save`. The training data is not required."""
        version = VersionedOutput(spark, path).current()
        inputs = ModelInputs(**version.notes["inputs"])
        encoding = None
        if "prior" in version.notes:
            category_stats_df = spark.read.parquet(
                f"{version.folder}/category_statistics"
            )
            encoding = TargetEncoding(
                inputs.categorical, category_stats_df, version.notes["prior"]
            )
        trees = TreeEnsemble.from_table(spark.read.parquet(f"{version.folder}/nodes"))
        return cls(Parameters(**version.notes["parameters"]), inputs, trees, encoding)
