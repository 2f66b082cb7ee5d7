"""DuckDB reference SQL for the feature queries."""

from lotwise.queries.cleaning_sql import (
    FIXED_DICTIONARY_CODES,
    PARSED_FLAGS,
    VOCABULARY_IDS,
)
from lotwise.queries.common_sql import (
    DATE_PARTS,
    SALES,
    SNAPSHOTS,
    decimal,
    format_each,
    integer,
)
from lotwise.queries.spatial_sql import NEAREST_AREAS, NEIGHBOR_MEANS
from lotwise.schema import CODE_LISTS, FLAGS

ROOM_FEATURES = f"""
SELECT snapshot_year, parcelid,
    nullif(greatest(coalesce(bathroomcnt, -1), coalesce(calculatedbathnbr, -1)), -1) AS bathroom_count,
    nullif(greatest(coalesce(finishedsquarefeet50, -1), coalesce(finishedfloor1squarefeet, -1)), -1)
        AS finishedsquarefeet50,
    bathroom_count - threequarterbathnbr AS full_bath_room_count,
    bedroomcnt + bathroom_count AS derived_room_cnt,
    CASE WHEN roomcnt >= 1 THEN calculatedfinishedsquarefeet / roomcnt END AS avg_area_per_room,
    CASE WHEN derived_room_cnt >= 1 THEN calculatedfinishedsquarefeet / derived_room_cnt END
        AS derived_avg_area_per_room,
    (finishedsquarefeet12 IS NULL)::DOUBLE AS missing_finished_area,
    (finishedsquarefeet15 IS NULL)::DOUBLE AS missing_total_area,
    (bathroom_count IS NULL)::DOUBLE AS missing_bathroom_cnt_calc
FROM {SNAPSHOTS}"""

_TAX_PER_SQFT = (
    "taxamount / nullif(calculatedfinishedsquarefeet, 0) AS property_tax_per_sqft"
)
RATIO_FEATURES = f"""
SELECT snapshot_year, parcelid,
    garagetotalsqft / nullif(garagecarcnt, 0) AS average_garage_size,
    structuretaxvaluedollarcnt / nullif(taxvaluedollarcnt, 0) AS structure_tax_value_ratio,
    landtaxvaluedollarcnt / nullif(taxvaluedollarcnt, 0) AS land_tax_value_ratio,
    {_TAX_PER_SQFT}
FROM {SNAPSHOTS}"""

CENSUS_NUMBERS = f"""
SELECT snapshot_year, parcelid,
    {decimal("p.censustractandblock")} AS censustractandblock,
    {decimal("p.rawcensustractandblock")} AS census_track_front_half,
    {integer("substr(p.censustractandblock, 9)")} AS census_track_letter_half
FROM {SNAPSHOTS} p"""

ROTATED_COORDINATES = f"""
SELECT snapshot_year, parcelid, latitude + longitude AS location_1, latitude - longitude AS location_2,
    latitude + longitude / 2 AS location_3, latitude - longitude / 2 AS location_4
FROM {SNAPSHOTS}"""

CALENDAR_FEATURES = (
    f"SELECT snapshot_year, parcelid, logerror, {DATE_PARTS} FROM {SALES}"
)

_ZIP_MEASURES = [
    "lotsizesquarefeet",
    "yearbuilt",
    "calculatedfinishedsquarefeet",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "property_tax_per_sqft",
]
ZIP_MEANS = f"""
SELECT snapshot_year, regionidzip, count(*) AS parcel_count, {format_each("avg({0}) AS {0}_mean", _ZIP_MEASURES)}
FROM (SELECT *, {_TAX_PER_SQFT} FROM {SNAPSHOTS}) WHERE regionidzip IS NOT NULL GROUP BY ALL"""

_DEVIATION_TEMPLATE = """{0} - {0}_mean AS regionidzip_{0}_diff,
    ({0} - {0}_mean) / nullif({0}_mean, 0) AS regionidzip_{0}_percent"""
ZIP_DEVIATIONS = f"""
SELECT snapshot_year, parcelid, parcel_count AS regionidzip_groupcnt, {format_each(_DEVIATION_TEMPLATE, _ZIP_MEASURES)}
FROM (SELECT *, {_TAX_PER_SQFT} FROM {SNAPSHOTS}) LEFT JOIN ({ZIP_MEANS}) USING (snapshot_year, regionidzip)"""

_REPLACED_COLUMNS = [*FLAGS, *CODE_LISTS, "finishedsquarefeet50", "censustractandblock"]
_FEATURE_GROUP_QUERIES = [
    PARSED_FLAGS,
    FIXED_DICTIONARY_CODES,
    VOCABULARY_IDS,
    CENSUS_NUMBERS,
    ROOM_FEATURES,
    RATIO_FEATURES,
    NEAREST_AREAS,
    NEIGHBOR_MEANS,
    ROTATED_COORDINATES,
    ZIP_DEVIATIONS,
]
_FEATURES = f"""(
    SELECT * FROM (SELECT * EXCLUDE ({", ".join(_REPLACED_COLUMNS)}) FROM {SNAPSHOTS})
    {" ".join(f"JOIN ({query}) USING (snapshot_year, parcelid)" for query in _FEATURE_GROUP_QUERIES)})"""
_TRAINING = f"(SELECT *, {DATE_PARTS} FROM {SALES} s LEFT JOIN {_FEATURES} f USING (snapshot_year, parcelid))"

_SPATIAL_COLUMNS = """area_id, area_center_distance, neighbor_mean_taxvaluedollarcnt_wrt_latitude_longitude,
    neighbor_mean_finishedsquarefeet15_wrt_latitude_longitude, neighbor_mean_yearbuilt_wrt_latitude_longitude,
    neighbor_mean_roomcnt_wrt_latitude_longitude"""
_DERIVED_COLUMNS = f"""census_track_letter_half, bathroom_count, full_bath_room_count, derived_room_cnt, avg_area_per_room,
    derived_avg_area_per_room, missing_finished_area, missing_total_area, missing_bathroom_cnt_calc,
    average_garage_size, structure_tax_value_ratio, land_tax_value_ratio, property_tax_per_sqft, {_SPATIAL_COLUMNS},
    location_1, location_2, location_3, location_4, regionidzip_groupcnt,
    regionidzip_lotsizesquarefeet_diff, regionidzip_lotsizesquarefeet_percent,
    regionidzip_yearbuilt_diff, regionidzip_yearbuilt_percent,
    regionidzip_calculatedfinishedsquarefeet_diff, regionidzip_calculatedfinishedsquarefeet_percent,
    regionidzip_structuretaxvaluedollarcnt_diff, regionidzip_structuretaxvaluedollarcnt_percent,
    regionidzip_landtaxvaluedollarcnt_diff, regionidzip_landtaxvaluedollarcnt_percent,
    regionidzip_taxamount_diff, regionidzip_taxamount_percent,
    regionidzip_property_tax_per_sqft_diff, regionidzip_property_tax_per_sqft_percent"""

PROPERTY_FEATURES = f"""
SELECT snapshot_year, parcelid, finishedsquarefeet50, propertylandusetypeid, regionidzip, taxdelinquencyflag,
    propertyzoningdescid, propertycountylandusecodeid, {_DERIVED_COLUMNS}
FROM {_FEATURES}"""

TRAINING_TABLE = f"""
SELECT snapshot_year, parcelid, logerror, propertylandusetypeid, propertyzoningdescid, {_DERIVED_COLUMNS}, year, month, quarter
FROM {_TRAINING}"""

MODEL_INPUTS = f"""
SELECT snapshot_year, parcelid, logerror, airconditioningtypeid, bedroomcnt, calculatedfinishedsquarefeet,
    finishedsquarefeet12, finishedsquarefeet15, finishedsquarefeet50, garagecarcnt, garagetotalsqft, hashottuborspa,
    heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, propertylandusetypeid, regionidzip, roomcnt,
    threequarterbathnbr, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount,
    taxdelinquencyflag, censustractandblock, census_track_front_half, census_track_letter_half, bathroom_count,
    derived_avg_area_per_room, missing_bathroom_cnt_calc, property_tax_per_sqft, {_SPATIAL_COLUMNS}, location_1,
    regionidzip_groupcnt, regionidzip_property_tax_per_sqft_diff, regionidzip_property_tax_per_sqft_percent,
    year, month, quarter
FROM {_TRAINING} WHERE abs(logerror) <= 0.4"""
