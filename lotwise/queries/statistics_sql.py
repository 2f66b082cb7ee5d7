"""DuckDB reference SQL for the median and dominant-value queries."""

from lotwise.queries.common_sql import SALES, SNAPSHOTS, format_each
from lotwise.queries.statistics import DOMINANT_VALUE_COLUMNS

_PERIOD_KINDS = ["year", "month", "quarter"]

PERIOD_MEDIANS = " UNION ALL ".join(
    f"""SELECT '{period_kind}' AS period_kind, {period_kind}(transactiondate)::INT AS period_value,
        count(logerror) AS label_count, median(logerror) AS median_logerror
    FROM {SALES} WHERE transactiondate IS NOT NULL GROUP BY period_value"""
    for period_kind in _PERIOD_KINDS
)

_PERIOD_MEDIAN_TEMPLATE = """CASE WHEN transactiondate IS NOT NULL
    THEN median(logerror) OVER (PARTITION BY {0}(transactiondate)) END AS logerror_{0}"""
PERIOD_MEDIAN_FEATURES = f"SELECT snapshot_year, parcelid, logerror, {format_each(_PERIOD_MEDIAN_TEMPLATE, _PERIOD_KINDS)} FROM {SALES}"

_PRIOR_YEAR_MEDIAN_TEMPLATE = """(
    SELECT median(e.logerror) FROM train_2016 e
    WHERE {0}(e.transactiondate) = {0}(s.transactiondate)) AS logerror_{0}"""
PRIOR_YEAR_MEDIAN_FEATURES = f"""
SELECT parcelid, transactiondate, logerror, {format_each(_PRIOR_YEAR_MEDIAN_TEMPLATE, ["month", "quarter"])} FROM train_2017 s"""


def _dominant_values_sql(values_sql: str, group_keys: str) -> str:
    iteration_ctes = ", ".join(f"""step_{iteration + 1} AS MATERIALIZED (
        SELECT {group_keys}, [{format_each("coalesce(avg(value) FILTER (nearest = {0}), centres[{0}])", (1, 2, 3))}] AS moved,
            [{format_each("count(*) FILTER (nearest = {0})", (1, 2, 3))}] AS sizes
        FROM (
            SELECT {group_keys}, value, moved AS centres, [abs(value - centre) FOR centre IN moved] AS gaps,
                list_position(gaps, list_min(gaps)) AS nearest
            FROM vals JOIN step_{iteration} USING ({group_keys}) WHERE value IS NOT NULL)
        GROUP BY {group_keys}, centres)""" for iteration in range(10))
    return f"""
    WITH vals AS MATERIALIZED ({values_sql}),
    step_0 AS (
        SELECT {group_keys}, count(value) AS value_count, (arg_min(value, parcelid) + arg_max(value, parcelid)) / 2 AS ends,
            [min(value), (min(value) + max(value)) / 2, max(value)] AS moved
        FROM vals GROUP BY ALL),
    {iteration_ctes},
    largest AS (
        FROM (SELECT {group_keys}, unnest(moved) AS centre, unnest(sizes) AS size FROM step_10)
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY size DESC, centre) = 1)
    SELECT {group_keys}, value_count, CASE WHEN value_count > 3 THEN centre ELSE ends END AS dominant_value,
        CASE WHEN value_count > 3 THEN size END AS cluster_size
    FROM step_0 LEFT JOIN largest USING ({group_keys})"""


DOMINANT_VALUE_BY_COLUMN = _dominant_values_sql(
    f"""SELECT snapshot_year, parcelid, column_name, value
    FROM (FROM {SNAPSHOTS} UNION ALL BY NAME SELECT unnest([2016, 2017]) AS snapshot_year)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(DOMINANT_VALUE_COLUMNS)}))""",
    "snapshot_year, column_name",
)

DOMINANT_VALUE_BY_ZIP = _dominant_values_sql(
    f"""SELECT snapshot_year, parcelid, regionidzip, taxvaluedollarcnt AS value
    FROM {SNAPSHOTS} WHERE regionidzip IS NOT NULL""",
    "snapshot_year, regionidzip",
)
