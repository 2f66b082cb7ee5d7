"""DuckDB reference SQL for the cleaning and encoding queries."""

from lotwise.queries.common_sql import (
    SALES,
    SNAPSHOTS,
    SOLD_PARCELS,
    decimal,
    format_each,
)
from lotwise.schema import CENSUS_IDS, CODE_LISTS, FLAGS, NUMERIC_ATTRIBUTES


def _parse_flag_sql(name: str) -> str:
    return (
        f"CASE WHEN {name} IN ('true', 'Y') THEN 1.0::DOUBLE ELSE {decimal(name)} END"
    )


PARSED_FLAGS = f"""
SELECT snapshot_year, parcelid, {", ".join(f"{_parse_flag_sql('p.' + name)} AS {name}" for name in FLAGS)},
    ({" + ".join(f"(p.{name} IS NOT NULL AND {_parse_flag_sql('p.' + name)} IS NULL)::INT" for name in FLAGS)}) AS invalid_flags
FROM {SNAPSHOTS} p"""

_VALIDATION_RULES = [
    *((name, "invalid_flag", f"{_parse_flag_sql(name)} IS NULL") for name in FLAGS),
    *((name, "not_a_number", f"{decimal(name)} IS NULL") for name in CENSUS_IDS),
    *(
        (name, "unknown_code", f"{name} NOT IN {tuple(codes)}")
        for name, codes in CODE_LISTS.items()
    ),
]
SNAPSHOT_VALIDATION_ERRORS = " UNION ALL ".join(
    f"""SELECT snapshot_year, parcelid, '{name}' AS column_name, '{error_type}' AS problem
    FROM {SNAPSHOTS} WHERE {name} IS NOT NULL AND {predicate}"""
    for name, error_type, predicate in _VALIDATION_RULES
)

COMBINED_SNAPSHOTS = f"SELECT * FROM {SNAPSHOTS}"

DOWNCAST_SNAPSHOTS = f"SELECT * REPLACE ({format_each('{0}::FLOAT AS {0}', NUMERIC_ATTRIBUTES)}) FROM {SNAPSHOTS}"

COMBINED_BATHROOM_COUNTS = f"""
SELECT snapshot_year, parcelid,
    greatest(a, b) AS plain_max, least(a, b) AS plain_min, list_avg([a, b]) AS plain_mean,
    a + b AS plain_sum, a - b AS plain_dif,
    nullif(greatest(c, d), -1) AS sentinel_max, nullif(least(c, d), -1) AS sentinel_min,
    nullif((c + d) / 2, -1) AS sentinel_mean, nullif(c + d, -1) AS sentinel_sum, nullif(c - d, -1) AS sentinel_dif
FROM (
    SELECT *, bathroomcnt AS a, calculatedbathnbr AS b, coalesce(a, -1) AS c, coalesce(b, -1) AS d
    FROM {SNAPSHOTS})"""

_DICTIONARY_CODE_EXPRS = [
    f"""CASE WHEN {name} IS NULL THEN -1
    ELSE coalesce(list_position({codes}::DOUBLE[], {name}) - 1, {len(codes)}) END::INT AS {name}"""
    for name, codes in CODE_LISTS.items()
]
FIXED_DICTIONARY_CODES = f"SELECT snapshot_year, parcelid, {', '.join(_DICTIONARY_CODE_EXPRS)} FROM {SNAPSHOTS}"

_MIN_SHIFT_TEMPLATE = "coalesce(floor({0} - min({0}) OVER (PARTITION BY snapshot_year)), -1)::BIGINT AS {0}_code"
MIN_SHIFT_CODES = f"""
SELECT snapshot_year, parcelid, {format_each(_MIN_SHIFT_TEMPLATE, ["regionidzip", "yearbuilt", "bathroomcnt"])} FROM {SNAPSHOTS}"""

_LEVELS = " UNION ".join(
    f"SELECT {column_index} AS place, '{name}' AS name, {name} AS level FROM parcels UNION SELECT {column_index}, '{name}', NULL"
    for column_index, name in enumerate(CODE_LISTS)
)
_ONE_HOT_INDEX_TEMPLATE = "(SELECT slot FROM indicators WHERE name = '{0}' AND level IS NOT DISTINCT FROM {0}) AS {0}_slot"
ONE_HOT_INDICES = f"""
WITH parcels AS {SNAPSHOTS},
indicators AS (SELECT *, (row_number() OVER (ORDER BY place, level NULLS LAST) - 1)::INT AS slot FROM ({_LEVELS}))
SELECT snapshot_year, parcelid, {format_each(_ONE_HOT_INDEX_TEMPLATE, CODE_LISTS)}, (SELECT count(*) FROM indicators)::INT AS indicator_count
FROM parcels"""

FREQUENT_VOCABULARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS code, (row_number() OVER (ORDER BY {name}) - 1)::INT AS code_id,
        count(*) FILTER (snapshot_year = 2016) AS count_2016, count(*) FILTER (snapshot_year = 2017) AS count_2017
    FROM {SNAPSHOTS} WHERE {name} IS NOT NULL
    GROUP BY {name} HAVING count_2016 >= {threshold} OR count_2017 >= {threshold}"""
    for name, threshold in (
        ("propertyzoningdesc", 5000),
        ("propertycountylandusecode", 300),
    )
)

VOCABULARY_IDS = f"""
WITH vocabulary AS ({FREQUENT_VOCABULARY})
SELECT snapshot_year, parcelid,
    coalesce(z.code_id, -1) AS propertyzoningdescid, coalesce(u.code_id, -1) AS propertycountylandusecodeid
FROM {SNAPSHOTS} p
LEFT JOIN vocabulary z ON z.column_name = 'propertyzoningdesc' AND z.code = p.propertyzoningdesc
LEFT JOIN vocabulary u ON u.column_name = 'propertycountylandusecode' AND u.code = p.propertycountylandusecode"""

_ENCODED_COLUMNS = [
    "heatingorsystemtypeid",
    "propertylandusetypeid",
    "airconditioningtypeid",
    "regionidzip",
    "propertyzoningdesc",
]
_TARGET_ENCODING_TEMPLATE = """(
    SELECT (coalesce(sum(logerror), 0) + 17 * (SELECT avg(logerror) FROM fit)) / (count(*) + 17)
    FROM fit WHERE fit.{0} IS NOT DISTINCT FROM p.{0}) AS {0}_encoded"""
TARGET_ENCODED_CATEGORIES = f"""
WITH fit AS (SELECT * FROM train_2016 JOIN properties_2016 USING (parcelid) WHERE abs(logerror) <= 0.4)
SELECT parcelid, {format_each(_TARGET_ENCODING_TEMPLATE, _ENCODED_COLUMNS)} FROM properties_2017 p"""

_CATEGORICAL_COLUMNS = [
    *_ENCODED_COLUMNS[:3],
    "propertycountylandusecode",
    "propertyzoningdesc",
]
_OUT_OF_FOLD_TEMPLATE = """(
    SELECT (coalesce(sum(o.logerror), 0) + 17 * prior) / (count(*) + 17)
    FROM fit o WHERE o.fold_no <> s.fold_no AND o.{0} IS NOT DISTINCT FROM s.{0}) AS {0}_encoded"""
OUT_OF_FOLD_STATISTICS = f"""
WITH fit AS MATERIALIZED (
    SELECT *, ((parcelid % 5 + 5) % 5)::INT AS fold_no
    FROM {SALES} s LEFT JOIN {SNAPSHOTS} p USING (snapshot_year, parcelid) WHERE abs(logerror) <= 0.4),
priors AS (SELECT own, avg(logerror) AS prior FROM range(5) folds (own) JOIN fit ON fold_no <> own GROUP BY own)
SELECT snapshot_year, parcelid, transactiondate, logerror, fold_no, {format_each(_OUT_OF_FOLD_TEMPLATE, _CATEGORICAL_COLUMNS)}
FROM fit s LEFT JOIN priors ON fold_no = own"""

_FREQUENT_LEVELS_TEMPLATE = """kept_{0} AS (
    SELECT {0} AS value, row_number() OVER (ORDER BY {0}) - 1 AS level
    FROM fit WHERE {0} IS NOT NULL GROUP BY {0} HAVING count(*) >= 100)"""
_LEVEL_INDEX_TEMPLATE = """if({0} IS NULL, -1,
    coalesce((SELECT level FROM kept_{0} WHERE value = {0}), (SELECT count(*) FROM kept_{0})))::INT AS {0}_level"""
POOLED_LEVELS = f"""
WITH fit AS MATERIALIZED (FROM {SOLD_PARCELS} WHERE abs(logerror) <= 0.4), {format_each(_FREQUENT_LEVELS_TEMPLATE, _CATEGORICAL_COLUMNS)}
SELECT snapshot_year, parcelid, {format_each(_LEVEL_INDEX_TEMPLATE, _CATEGORICAL_COLUMNS)} FROM {SNAPSHOTS}"""
