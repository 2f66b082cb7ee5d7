"""Default job settings for the predefined queries."""

from pyspark.sql import SparkSession

from lotwise import scratch
from lotwise.settings import Settings


def scratch_settings(spark: SparkSession, folder: str, **overrides) -> Settings:
    """Return settings that read the inputs and `area_centres` from `folder` and write to a new scratch folder."""
    options = {"area_model": f"{folder}/area_centres.parquet", **overrides}
    return Settings(
        input_folder=folder,
        output_folder=scratch.new_scratch_path(spark, "query"),
        **options,
    )


def saved_model_settings(spark: SparkSession, folder: str, **overrides) -> Settings:
    """Return `scratch_settings` configured to score with the `model_nodes` saved in `folder`."""
    return scratch_settings(
        spark, folder, saved_model=f"{folder}/model_nodes.parquet", **overrides
    )
