"""DuckDB reference SQL for the area and nearest-neighbour queries, using brute-force search."""

from collections.abc import Sequence

from lotwise.queries.common_sql import SALES, SNAPSHOTS, format_each

_COORDINATES = ["latitude", "longitude"]


def _squared_distance_sql(feature_cols: Sequence[str]) -> str:
    return format_each("(p.{0} - d.{0}) * (p.{0} - d.{0})", feature_cols, " + ")


def _assign_areas_sql(points: str, centres: str) -> str:
    return f"""(
    SELECT p.*, nearest.area_id, sqrt(nearest.squared) AS area_center_distance
    FROM {points} p LEFT JOIN (
        SELECT p.latitude, p.longitude,
            min({{'squared': {_squared_distance_sql(_COORDINATES)}, 'area_id': d.area_id}}) AS nearest
        FROM (SELECT DISTINCT latitude, longitude FROM {points}) p, {centres} d
        GROUP BY ALL) USING (latitude, longitude))"""


_PARCEL_AREAS = _assign_areas_sql(SNAPSHOTS, "area_centres")

NEAREST_AREAS = f"SELECT snapshot_year, parcelid, area_id, area_center_distance FROM {_PARCEL_AREAS}"

AREA_SUMMARY = f"""
WITH parcels AS MATERIALIZED {_PARCEL_AREAS},
described AS (
    SELECT snapshot_year, area_id, count(*) AS parcels, avg(area_center_distance) AS mean_distance,
        max(area_center_distance) AS max_distance, avg(taxvaluedollarcnt) AS mean_tax_value
    FROM parcels GROUP BY ALL),
sold AS (
    SELECT snapshot_year, area_id, count(*) AS sales, avg(logerror) AS mean_logerror
    FROM parcels JOIN {SALES} s USING (snapshot_year, parcelid) GROUP BY ALL)
SELECT snapshot_year, area_id, coalesce(parcels, 0) AS parcel_count, mean_distance, max_distance, mean_tax_value,
    coalesce(sales, 0) AS sale_count, mean_logerror
FROM (SELECT unnest([2016, 2017]) AS snapshot_year, area_id FROM area_centres)
LEFT JOIN described USING (snapshot_year, area_id)
LEFT JOIN sold USING (snapshot_year, area_id)"""

_AREA_MEAN_TEMPLATE = "CASE WHEN area_id IS NOT NULL AND count(*) OVER area >= 100 THEN avg({0}) OVER area END"
_AREA_DIFF_TEMPLATE = f"{{0}} - {_AREA_MEAN_TEMPLATE} AS area_id_{{0}}_diff"
_AREA_DIFF_AND_PERCENT_TEMPLATE = f"{_AREA_DIFF_TEMPLATE}, ({{0}} - {_AREA_MEAN_TEMPLATE}) / nullif({_AREA_MEAN_TEMPLATE}, 0) AS area_id_{{0}}_percent"
AREA_DEVIATIONS = f"""
SELECT snapshot_year, parcelid, area_id, CASE WHEN area_id IS NOT NULL THEN count(*) OVER area END AS area_id_groupcnt,
    {format_each(_AREA_DIFF_AND_PERCENT_TEMPLATE, ["lotsizesquarefeet"])}, {format_each(_AREA_DIFF_TEMPLATE, ["yearbuilt"])},
    {format_each(_AREA_DIFF_AND_PERCENT_TEMPLATE, ["calculatedfinishedsquarefeet", "taxamount"])}
FROM {_PARCEL_AREAS} WINDOW area AS (PARTITION BY snapshot_year, area_id)"""

_KMEANS_ITERATION_CTES = ", ".join(f"""centres_{iteration + 1} AS MATERIALIZED (
    SELECT area_id, coalesce(avg(a.latitude), c.latitude) AS latitude,
        coalesce(avg(a.longitude), c.longitude) AS longitude, count(a.latitude) AS point_count
    FROM centres_{iteration} c LEFT JOIN {_assign_areas_sql("points", f"centres_{iteration}")} a USING (area_id)
    GROUP BY area_id, c.latitude, c.longitude)""" for iteration in range(10))
REFINED_CENTRES = f"""
WITH points AS MATERIALIZED (SELECT latitude, longitude FROM {SNAPSHOTS}),
centres_0 AS (SELECT * FROM area_centres), {_KMEANS_ITERATION_CTES}
SELECT * FROM centres_10"""


def _nearest_neighbors_sql(
    parcels: str, candidates: str, value_col: str, feature_cols: Sequence[str]
) -> str:
    not_null_filter = format_each("{0} IS NOT NULL", feature_cols, " AND ")
    return f"""(
    WITH pairs AS NOT MATERIALIZED (
        SELECT p.parcelid, d.parcelid AS neighbor, d.{value_col} AS value, {_squared_distance_sql(feature_cols)} AS squared
        FROM (FROM {parcels} WHERE {not_null_filter}) p, (FROM {candidates} WHERE {not_null_filter} AND {value_col} IS NOT NULL) d
        WHERE p.parcelid <> d.parcelid),
    reach AS (SELECT parcelid, list_max(min(squared, 5)) AS fifth FROM pairs GROUP BY parcelid)
    SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY squared, neighbor)::INT AS place
    FROM pairs JOIN reach USING (parcelid) WHERE squared <= fifth QUALIFY place <= 5)"""


_WEIGHTED_MEAN = "coalesce(avg(value) FILTER (squared = 0), sum(value / sqrt(squared)) / sum(1 / sqrt(squared)))"


def _neighbor_mean_sql(
    target_col: str, feature_cols: Sequence[str], suffix: str
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {year} AS snapshot_year, parcelid, {_WEIGHTED_MEAN} AS neighbor_mean_{target_col}_wrt_{suffix}
        FROM properties_{year}
        LEFT JOIN {_nearest_neighbors_sql(f"properties_{year}", f"properties_{year}", target_col, feature_cols)} USING (parcelid)
        GROUP BY parcelid"""
        for year in (2016, 2017)
    )


NEIGHBOR_MEANS = f"SELECT * FROM (SELECT snapshot_year, parcelid FROM {SNAPSHOTS})" + "".join(
    f" LEFT JOIN ({_neighbor_mean_sql(target_col, _COORDINATES, 'latitude_longitude')}) USING (snapshot_year, parcelid)"
    for target_col in (
        "taxvaluedollarcnt",
        "finishedsquarefeet15",
        "yearbuilt",
        "roomcnt",
    )
)

NEIGHBOR_MEAN_BY_SIZE = _neighbor_mean_sql(
    "taxvaluedollarcnt", ["calculatedfinishedsquarefeet"], "size"
)

NEIGHBOR_MEAN_BY_TRAITS = _neighbor_mean_sql(
    "taxvaluedollarcnt",
    ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt"],
    "traits",
)

NEAREST_PARCELS = f"""
SELECT parcelid, place AS neighbor_rank, neighbor AS neighbor_parcelid, sqrt(squared) AS distance
FROM {_nearest_neighbors_sql("properties_2017", "properties_2017", "parcelid", _COORDINATES)}"""

_SOLD_IN_2016 = """(
    SELECT parcelid, latitude, longitude, avg(logerror) AS label
    FROM properties_2016 JOIN train_2016 USING (parcelid) WHERE abs(logerror) <= 0.4 GROUP BY ALL)"""
NEARBY_SALE_ERROR = f"""
SELECT parcelid, {_WEIGHTED_MEAN} AS nearby_logerror, sqrt(max(squared)) AS farthest_distance
FROM properties_2017 LEFT JOIN {_nearest_neighbors_sql("properties_2017", _SOLD_IN_2016, "label", _COORDINATES)} USING (parcelid)
GROUP BY parcelid"""
