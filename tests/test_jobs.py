"""End-to-end job tests covering settings, the CLI, saved outputs and resuming."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from lotwise import cli
from lotwise.plans import exploration, features, training
from lotwise.queries.defaults import scratch_settings
from lotwise.schema import CODE_LISTS
from lotwise.settings import Settings
from lotwise.sources.store import VersionedOutput, StoredTable
from tests.support import assert_same_rows

STAGES = ["typed_inputs", "areas", "features", "training", "model", "predictions"]


def count_output_versions(settings):
    return [
        len(list(Path(settings.output(stage)).glob("output_version=*")))
        for stage in STAGES
    ]


def test_one_hot_job_saves_wide_table_and_indicator_names(spark, small_folder):
    settings = scratch_settings(spark, small_folder)
    wide_df = features.run_one_hot(spark, settings)
    indicator_names = (
        VersionedOutput(spark, settings.output("one_hot")).current().notes["indicators"]
    )
    assert wide_df.columns == [
        *(name for name in settings.snapshots(spark).columns if name not in CODE_LISTS),
        *indicator_names,
    ]
    assert {"fips_6037", "fips_null"} <= set(indicator_names)


def test_feature_job_raises_without_area_model(spark, small_folder):
    with pytest.raises(FileNotFoundError, match="areas"):
        features.run_features(
            spark, scratch_settings(spark, small_folder, area_model=None)
        )


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (features.run_features, "flags are invalid"),
        (exploration.run_exploration, "Pairing turns"),
    ],
)
def test_strict_jobs_raise_on_invalid_input(spark, odd_folder, job, complaint):
    with pytest.raises(ValueError, match=complaint):
        job(spark, scratch_settings(spark, odd_folder, strict=True))


def test_cli_runs_job_from_settings_file(spark, tmp_path, small_folder, caplog):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"input_folder": small_folder, "output_folder": "overridden"})
    )
    with caplog.at_level(logging.WARNING, "lotwise"):
        cli.main(
            [
                "explore",
                "--settings",
                str(settings_path),
                "--output-folder",
                str(tmp_path),
                "--years",
                "16",
            ]
        )

    settings = Settings(
        **VersionedOutput(spark, f"{tmp_path}/settings/explore").current().notes
    )
    audit_df = exploration.audit_join(
        settings.sales(spark), settings.snapshots(spark), [2016]
    )
    assert_same_rows(
        StoredTable(spark, settings.output("report/row_counts")).read(), audit_df
    )
    assert {report.name for report in (tmp_path / "report").iterdir()} == {
        "row_counts",
        "profile",
        "correlations",
        "label_correlations",
        "census_id_mismatches",
        "smallest_census_ids",
    }


@pytest.mark.parametrize(
    "fault",
    [{"colour": 1}, {"years": []}, {"drop_groups": ["ugly"]}, {"learner": "linear"}],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError):
        Settings.load(input_folder="in", output_folder="out", **fault)


def test_example_settings_load():
    assert (
        len(
            Settings.load(
                str(Path(__file__).parents[1] / "settings.example.json")
            ).parameter_grid()
        )
        == 4
    )
