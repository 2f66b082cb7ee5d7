"""Feature engineering job: transform raw snapshots into the feature table shared by training and scoring."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from lotwise import scratch
from lotwise.concurrency import run_together
from lotwise.functions.arithmetic import (
    combine_values,
    missing_indicator,
    safe_divide,
    rotate_coordinates,
)
from lotwise.functions.parsing import parse_integer_suffix, parse_decimal
from lotwise.operators.areas import Centres
from lotwise.operators.cleaning import combine_columns, downcast_doubles, parse_flags
from lotwise.operators.encoding import OneHotLayout, encode_fixed_lists
from lotwise.operators.groups import PeerGroups
from lotwise.operators.joins import prefilter_by_keys
from lotwise.operators.neighbors import neighbor_means
from lotwise.operators.sizing import partition_for_sorting, repartition_if_needed
from lotwise.operators.vocabulary import apply_vocabulary, fit_vocabulary
from lotwise.plans.areas import load_centres
from lotwise.plans.corrected import (
    STORED_SNAPSHOTS,
    read_current_snapshots,
    count_ingested_files,
)
from lotwise.plans.validation import find_invalid_flags
from lotwise.schema import (
    CODE_LISTS,
    COORDINATES,
    FLAGS,
    PARCEL_ID,
    PARCEL_KEY,
    SNAPSHOT_YEAR,
    ZIP,
)
from lotwise.session import tuned_for_wide_tables
from lotwise.settings import Settings
from lotwise.sources.inputs import SNAPSHOTS
from lotwise.sources.store import StoredTable

log = logging.getLogger(__name__)

FEATURES = "features"

# Row count a text code needs within a single snapshot to get its own vocabulary id.
VOCABULARY_THRESHOLDS = {"propertyzoningdesc": 5000, "propertycountylandusecode": 300}
# Columns averaged over a parcel's nearest neighbours, and columns compared with its ZIP code's means.
NEIGHBOR_TARGETS = ["taxvaluedollarcnt", "finishedsquarefeet15", "yearbuilt", "roomcnt"]
ZIP_MEASURES = [
    "lotsizesquarefeet",
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "property_tax_per_sqft",
]
# Longitude weights for location_1 to location_4.
ROTATIONS = [1.0, -1.0, 0.5, -0.5]


def ratio_columns() -> dict[str, Column]:
    """Return garage size per car, the structure and land shares of the tax value, and tax per square foot."""
    return {
        "average_garage_size": safe_divide("garagetotalsqft", "garagecarcnt"),
        "structure_tax_value_ratio": safe_divide(
            "structuretaxvaluedollarcnt", "taxvaluedollarcnt"
        ),
        "land_tax_value_ratio": safe_divide(
            "landtaxvaluedollarcnt", "taxvaluedollarcnt"
        ),
        "property_tax_per_sqft": safe_divide(
            "taxamount", "calculatedfinishedsquarefeet"
        ),
    }


def location_columns() -> dict[str, Column]:
    """Return the parcel's coordinates along four rotated axes."""
    return {
        f"location_{number}": rotate_coordinates(*COORDINATES, weight)
        for number, weight in enumerate(ROTATIONS, start=1)
    }


def merge_duplicate_columns(parcels: DataFrame) -> DataFrame:
    """Merge the two bathroom count columns and the two ground floor area columns, taking the maximum of each pair."""
    merge_options = {"method": "max", "sentinel": -1, "drop_inputs": True}
    parcels = combine_columns(
        parcels, "bathroomcnt", "calculatedbathnbr", "bathroom_count", **merge_options
    )
    return combine_columns(
        parcels,
        "finishedsquarefeet50",
        "finishedfloor1squarefeet",
        "finishedsquarefeet50",
        **merge_options,
    )


def room_columns() -> dict[str, Column]:
    """Return room counts, area per room and missing-value indicators. Apply after `merge_duplicate_columns`."""
    derived_rooms = combine_values("bedroomcnt", "bathroom_count", "sum")
    return {
        "full_bath_room_count": combine_values(
            "bathroom_count", "threequarterbathnbr", "dif"
        ),
        "derived_room_cnt": derived_rooms,
        "avg_area_per_room": safe_divide(
            "calculatedfinishedsquarefeet", "roomcnt", min_divisor=1
        ),
        "derived_avg_area_per_room": safe_divide(
            "calculatedfinishedsquarefeet", derived_rooms, min_divisor=1
        ),
        "missing_finished_area": missing_indicator("finishedsquarefeet12"),
        "missing_total_area": missing_indicator("finishedsquarefeet15"),
        "missing_bathroom_cnt_calc": missing_indicator("bathroom_count"),
    }


def census_columns() -> dict[str, Column]:
    """Return both census ids as numbers, and the block number that follows the tract's eight digits."""
    return {
        "censustractandblock": parse_decimal("censustractandblock"),
        "census_track_front_half": parse_decimal("rawcensustractandblock"),
        "census_track_letter_half": parse_integer_suffix("censustractandblock", skip=8),
    }


def property_features(
    parcels: DataFrame, snapshots: DataFrame, centres: Centres, years: Sequence[int]
) -> DataFrame:
    """Encode and enrich `parcels`, a subset of `snapshots`. Peer statistics use all parcels from the same year.

    Vocabularies, ZIP means and neighbours each read only the columns they need. The wide table is shuffled once,
    for the join with the spatial features, after long strings are encoded and before derived columns are added.
    Packing it for that shuffle costs a scan of the snapshots, which pays off only if all their rows are shuffled.
    """

    def encode_parcels() -> DataFrame:
        vocabulary = fit_vocabulary(
            snapshots, VOCABULARY_THRESHOLDS, SNAPSHOT_YEAR, years
        )
        return (
            parcels.transform(encode_fixed_lists, CODE_LISTS)
            .transform(merge_duplicate_columns)
            .transform(apply_vocabulary, vocabulary, list(VOCABULARY_THRESHOLDS))
            .transform(
                partition_for_sorting,
                parcels.count(),
                *PARCEL_KEY,
                packed=parcels is snapshots,
            )
            .transform(parse_flags, FLAGS)
            .withColumns(census_columns())
            .drop("rawcensustractandblock")
        )

    def build_spatial_features() -> DataFrame:
        means = neighbor_means(
            parcels,
            PARCEL_ID,
            NEIGHBOR_TARGETS,
            COORDINATES,
            by=[SNAPSHOT_YEAR],
            donors=snapshots,
        )
        return centres.assign(means).drop(*COORDINATES)

    def fit_zip_groups() -> PeerGroups:
        return PeerGroups.fit(
            snapshots.withColumns(ratio_columns()),
            ZIP,
            ZIP_MEASURES,
            by=[SNAPSHOT_YEAR],
        )

    encoded, spatial, peers = run_together(
        snapshots.sparkSession, [encode_parcels, build_spatial_features, fit_zip_groups]
    )
    return (
        encoded.join(spatial, PARCEL_KEY, "left")
        .withColumns({**room_columns(), **ratio_columns(), **location_columns()})
        .transform(peers.add_deviations)
    )


def get_feature_table(spark: SparkSession, settings: Settings) -> StoredTable:
    """Return the stored feature table."""
    return StoredTable(spark, settings.output(FEATURES), partition_by=[SNAPSHOT_YEAR])


def current_features(spark: SparkSession, settings: Settings, **expected) -> DataFrame:
    """Read the stored features. Raise ValueError if their lineage is stale or their metadata does not match `expected`."""
    table = get_feature_table(spark, settings)
    metadata, expected = table.current().notes, {
        **_get_lineage(spark, settings),
        **expected,
    }
    if mismatched_keys := [
        name for name, value in expected.items() if metadata.get(name) != value
    ]:
        raise ValueError(
            f"{table.path} was made with other {' and '.join(mismatched_keys)}; run the feature job again."
        )
    return table.read()


def features_are_current(spark: SparkSession, settings: Settings) -> bool:
    """Return whether the feature table exists and matches the current lineage and build configuration."""
    version = get_feature_table(spark, settings).latest()
    expected = {
        **_get_lineage(spark, settings),
        **_get_build_config(settings, load_centres(spark, settings)),
    }
    return version is not None and expected.items() <= version.notes.items()


def _get_lineage(spark: SparkSession, settings: Settings) -> dict:
    ingested_file_count = count_ingested_files(spark, settings, STORED_SNAPSHOTS)
    return {
        "snapshots": settings.origins(spark, SNAPSHOTS),
        "deliveries": ingested_file_count,
    }


def _get_build_config(settings: Settings, centres: Centres) -> dict:
    centres_hash = hashlib.sha256(
        centres.ids.tobytes() + centres.positions.tobytes()
    ).hexdigest()
    return {"areas": centres_hash, "precision": 32 if settings.downcast else 64}


def _checked_snapshots(spark: SparkSession, settings: Settings) -> DataFrame:
    snapshots = read_current_snapshots(spark, settings)
    flag_report = StoredTable(spark, settings.output("report/invalid_flags"))
    if invalid_count := flag_report.replace(find_invalid_flags(snapshots)).count():
        message = (
            f"{invalid_count} flags are invalid; they are listed in {flag_report.path}."
        )
        if settings.strict:
            raise ValueError(message)
        log.warning(message)
    return snapshots


@tuned_for_wide_tables
def run_features(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the `features` table for all parcels. Invalid flags are written to `report/invalid_flags`."""
    centres = load_centres(spark, settings)
    table = get_feature_table(spark, settings)
    metadata = {**_get_lineage(spark, settings), **_get_build_config(settings, centres)}
    with scratch.temporary(spark):
        snapshots = _checked_snapshots(spark, settings)
        features = property_features(snapshots, snapshots, centres, settings.years)
        return table.replace(
            downcast_doubles(features) if settings.downcast else features, **metadata
        )


def get_features_for_sales(
    spark: SparkSession, settings: Settings, sales: DataFrame
) -> DataFrame:
    """Read the feature table if it exists; otherwise compute features for at least the parcels in `sales`.

    Most parcels are never sold, so experiments do not need to wait for the full feature table.
    """
    centres = load_centres(spark, settings)
    if get_feature_table(spark, settings).latest():
        return current_features(spark, settings, **_get_build_config(settings, centres))
    snapshots = _checked_snapshots(spark, settings)
    candidate_parcels = prefilter_by_keys(snapshots, sales.select(PARCEL_KEY))
    features = property_features(candidate_parcels, snapshots, centres, settings.years)
    return downcast_doubles(features) if settings.downcast else features


def fit_one_hot_layout(snapshots: DataFrame) -> OneHotLayout:
    """Fit a one-hot layout for the nine coded columns, shared across all years, and log the indicator column names."""
    layout = OneHotLayout.fit(snapshots, list(CODE_LISTS))
    log.info("%d indicator columns: %s", len(layout.names), layout.names)
    return layout


@tuned_for_wide_tables
def run_one_hot(
    spark: SparkSession, settings: Settings, layout: OneHotLayout | None = None
) -> DataFrame:
    """Write the one-hot encoded snapshots to `one_hot`, for models that do not support categorical features."""
    snapshots = settings.snapshots(spark)
    layout = layout or fit_one_hot_layout(snapshots)
    table = StoredTable(spark, settings.output("one_hot"), partition_by=[SNAPSHOT_YEAR])
    return table.replace(
        layout.widen(repartition_if_needed(snapshots, PARCEL_ID)),
        indicators=layout.names,
    )
