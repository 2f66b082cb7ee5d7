"""DuckDB reference SQL for the exploration queries."""

from lotwise.queries.common_sql import SNAPSHOTS, SOLD_PARCELS, decimal, format_each
from lotwise.queries.exploration import REDUNDANT_PAIRS
from lotwise.schema import (
    CENSUS_IDS,
    CODE_LISTS,
    NUMERIC_ATTRIBUTES,
    PARCEL_ATTRIBUTES,
    SALES_SCHEMA,
    SNAPSHOT_SCHEMA,
    TEXT_CODES,
    YEARS,
)


def _profile_sql(name: str, data_type: str) -> str:
    return f"""'{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
    count(DISTINCT {name}) + (count({name}) < count(*))::INT AS distinct_count,
    count({name}) AS non_null_count, count({name}) / nullif(count(*), 0) AS non_null_share"""


def _distinct_values_sql(name: str, data_type: str) -> str:
    format_expr = {"double": "printf('%.4f', v)", "bigint": "v || '.0000'"}.get(
        data_type, "v::VARCHAR"
    )
    values_subquery = f"(SELECT string_agg({format_expr}, '|' ORDER BY v) FROM (SELECT DISTINCT {name} AS v FROM sold))"
    return f"CASE WHEN distinct_count <= 20 THEN coalesce({values_subquery}, '') END"


_SNAPSHOT_TYPES = {
    field.name: field.dataType.simpleString() for field in SNAPSHOT_SCHEMA
}
_SOLD_TYPES = {
    **_SNAPSHOT_TYPES,
    **{field.name: field.dataType.simpleString() for field in SALES_SCHEMA},
}

SOLD_PROFILE = f"WITH sold AS MATERIALIZED {SOLD_PARCELS} " + " UNION ALL ".join(
    f"SELECT *, {_distinct_values_sql(name, data_type)} AS listed_values FROM (SELECT {_profile_sql(name, data_type)} FROM sold)"
    for name, data_type in _SOLD_TYPES.items()
)

SNAPSHOT_PROFILES = " UNION ALL ".join(
    f"SELECT {year} AS snapshot_year, {_profile_sql(name, data_type)} FROM properties_{year}"
    for year in YEARS
    for name, data_type in _SNAPSHOT_TYPES.items()
)

_YEAR_AUDIT_TEMPLATE = """SELECT '{0}' AS year,
    (SELECT count(*) FROM properties_{0}) AS parcel_rows,
    (SELECT count(*) FROM train_{0}) AS sale_rows,
    (SELECT count(*) FROM train_{0} JOIN properties_{0} USING (parcelid)) AS paired_rows,
    (SELECT count(*) FROM train_{0} ANTI JOIN properties_{0} USING (parcelid)) AS orphan_sales,
    (SELECT count(*) FROM (FROM train_{0} EXCEPT ALL SELECT DISTINCT * FROM train_{0})) AS repeated_sales,
    (SELECT count(*) FROM (SELECT parcelid FROM train_{0} GROUP BY 1 HAVING count(*) > 1)) AS resold_parcels"""
_AUDIT_COUNTS = [
    "parcel_rows",
    "sale_rows",
    "paired_rows",
    "orphan_sales",
    "repeated_sales",
    "resold_parcels",
]
ROW_COUNT_AUDIT = f"""
SELECT coalesce(year, 'all') AS audit_scope, {format_each("sum(a.{0})::BIGINT AS {0}", _AUDIT_COUNTS)},
    sum(a.paired_rows) = sum(a.sale_rows) AS counts_match
FROM ({format_each(_YEAR_AUDIT_TEMPLATE, YEARS, " UNION ALL ")}) a GROUP BY ROLLUP (year)"""

_NUMERIC_CASTS = {
    "hashottuborspa": "coalesce(hashottuborspa <> '', false)::DOUBLE",
    "fireplaceflag": "coalesce(fireplaceflag <> '', false)::DOUBLE",
    "taxdelinquencyflag": "coalesce(taxdelinquencyflag = 'Y', false)::DOUBLE",
    **{name: decimal(name) for name in CENSUS_IDS},
}
NUMERIC_SALES = f"""
SELECT snapshot_year, parcelid,
    {", ".join(f"{_NUMERIC_CASTS.get(name, name)} AS {name}" for name in PARCEL_ATTRIBUTES if name not in TEXT_CODES)}, logerror
FROM {SOLD_PARCELS}"""

CORRELATION_MATRIX = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (snapshot_year))::DOUBLE FROM ({NUMERIC_SALES})
    UNION ALL BY NAME SELECT 0 AS row_no),
cells AS (FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (row_no))
SELECT column_a, column_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""

LABEL_CORRELATIONS = f"""
SELECT column_a AS column_name, pair_count, correlation FROM ({CORRELATION_MATRIX}) WHERE column_b = 'logerror'"""

CENSUS_ID_MISMATCHES = f"""
SELECT * FROM (SELECT snapshot_year, parcelid, {format_each("coalesce({0}, -1) AS {0}", CENSUS_IDS)} FROM ({NUMERIC_SALES}))
WHERE censustractandblock <> rawcensustractandblock"""

SMALLEST_POSITIVE_VALUES = " UNION ALL ".join(
    f"""SELECT {year} AS snapshot_year, '{name}' AS column_name, min(v) FILTER (v > 0) AS min_positive,
        count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count
    FROM (SELECT {_NUMERIC_CASTS.get(name, name)} AS v FROM properties_{year})"""
    for year in YEARS
    for name in [*NUMERIC_ATTRIBUTES, *CENSUS_IDS]
)

COLUMN_AGREEMENT = " UNION ALL ".join(
    f"""SELECT {year} AS snapshot_year, '{a}' AS column_a, '{b}' AS column_b,
        count(*) FILTER ({a} = {b}) AS equal_rows, count(*) FILTER ({a} <> {b}) AS different_rows,
        count({a}) FILTER ({b} IS NULL) AS only_a_rows, count({b}) FILTER ({a} IS NULL) AS only_b_rows,
        count(*) FILTER (coalesce({a}, {b}) IS NULL) AS neither_rows, max(abs({a} - {b})) AS max_difference
    FROM properties_{year}""" for year in YEARS for a, b in REDUNDANT_PAIRS
)

_LEVEL_COUNTS_TEMPLATE = """SELECT '{0}' AS column_name, {0} AS level_value,
    count(*) FILTER (source = '2016') AS count_2016, count(*) FILTER (source = '2017') AS count_2017,
    count(*) FILTER (source = 'sale') AS sale_count
FROM counted WHERE {0} IS NOT NULL GROUP BY {0}"""
CATEGORY_LEVEL_COUNTS = f"""
WITH counted AS (
    SELECT snapshot_year::VARCHAR AS source, * FROM {SNAPSHOTS}
    UNION ALL BY NAME SELECT 'sale' AS source, * FROM {SOLD_PARCELS})
{format_each(_LEVEL_COUNTS_TEMPLATE, CODE_LISTS, " UNION ALL ")}"""

_CHANGED_COLUMN_TEMPLATE = "CASE WHEN a.{0} IS DISTINCT FROM b.{0} THEN '{0}' END"
SNAPSHOT_CHANGES = f"""
SELECT parcelid, 'changed' AS change_kind, len(string_split(names, ','))::INT AS changed_count, names AS changed_columns
FROM (
    SELECT parcelid, concat_ws(',', {format_each(_CHANGED_COLUMN_TEMPLATE, sorted(PARCEL_ATTRIBUTES))}) AS names
    FROM properties_2016 a JOIN properties_2017 b USING (parcelid))
WHERE names <> ''
UNION ALL SELECT parcelid, 'added', NULL, NULL FROM properties_2017 ANTI JOIN properties_2016 USING (parcelid)
UNION ALL SELECT parcelid, 'removed', NULL, NULL FROM properties_2016 ANTI JOIN properties_2017 USING (parcelid)"""
