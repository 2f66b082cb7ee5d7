"""DuckDB reference SQL for the model scoring queries."""

from lotwise.queries.common_sql import DATE_PARTS, SNAPSHOTS, SOLD_PARCELS
from lotwise.schema import NUMERIC_ATTRIBUTES, YEARS

_INPUT_COLUMNS = [*NUMERIC_ATTRIBUTES, "year", "month", "quarter"]


def score_rows_sql(features_sql: str) -> str:
    """Build SQL that adds `prediction` and `rounded` by traversing `model_nodes`. The input must have date parts."""
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, [{", ".join(_INPUT_COLUMNS)}]::DOUBLE[] AS inputs FROM ({features_sql})),
    nodes AS MATERIALIZED (SELECT *, list_position({_INPUT_COLUMNS}, feature_name) AS input_no FROM model_nodes),
    walk AS (
        SELECT row_no, tree_id, node_no, input_no, threshold, node_value FROM numbered, nodes WHERE node_no = 1
        UNION ALL
        SELECT row_no, tree_id, node_no, input_no, threshold, node_value
        FROM (
            SELECT row_no, tree_id, 2 * node_no + coalesce(inputs[input_no] > threshold, false)::INT AS node_no
            FROM walk JOIN numbered USING (row_no))
        JOIN nodes USING (tree_id, node_no)),
    sums AS (
        SELECT row_no, sum(value) AS total
        FROM (SELECT row_no, tree_id, arg_max(node_value, node_no) AS value FROM walk GROUP BY ALL) GROUP BY ALL)
    SELECT numbered.*, coalesce(total, 0) AS prediction, round_even(prediction * 10000, 0) / 10000 AS rounded
    FROM numbered LEFT JOIN sums USING (row_no))"""


def with_sale_month_sql(parcels: str, month: str) -> str:
    """Build SQL that adds date parts for a sale month in Q4 of each parcel's snapshot year."""
    return f"SELECT *, snapshot_year - 2016 AS year, {month} AS month, 4 AS quarter FROM {parcels}"


def _prediction_table_sql(source_months: dict[int, int]) -> str:
    pivot_columns = ", ".join(
        f"max(rounded) FILTER (snapshot_year = {year} AND month = {source_month}) AS m{year}{month}"
        for year in YEARS
        for month, source_month in source_months.items()
    )
    return f"""
    SELECT parcelid, {pivot_columns} FROM {score_rows_sql(with_sale_month_sql(SNAPSHOTS, f"unnest({sorted(set(source_months.values()))})"))}
    GROUP BY parcelid HAVING count(DISTINCT snapshot_year) = 2"""


OCTOBER_PREDICTIONS = _prediction_table_sql({10: 10, 11: 10, 12: 10})

MONTHLY_PREDICTIONS = _prediction_table_sql({10: 10, 11: 11, 12: 12})

SCORED_SALES = score_rows_sql(
    f"SELECT *, {DATE_PARTS} FROM {SOLD_PARCELS} WHERE logerror IS NOT NULL"
)

ERROR_BY_ZIP = f"""
SELECT snapshot_year, regionidzip, count(*) AS sale_count, avg(abs(prediction - logerror)) AS mae,
    avg(prediction - logerror) AS mean_error, avg(abs(logerror)) AS zero_mae
FROM {SCORED_SALES} WHERE regionidzip IS NOT NULL GROUP BY ALL"""

_COVERED_SALES = f"""(
    SELECT *, unnest(['october', 'own']) AS mode FROM {SOLD_PARCELS}
    WHERE logerror IS NOT NULL AND year(transactiondate) = snapshot_year AND month(transactiondate) >= 10
        AND parcelid IN (SELECT parcelid FROM properties_2016 INTERSECT SELECT parcelid FROM properties_2017))"""
ERROR_BY_MONTH_MODE = f"""
SELECT strftime(transactiondate, '%Y%m')::INT AS sale_period, count(*) FILTER (mode = 'own') AS sale_count,
    avg(abs(rounded - logerror)) FILTER (mode = 'october') AS october_mae,
    avg(abs(rounded - logerror)) FILTER (mode = 'own') AS each_month_mae
FROM {score_rows_sql(with_sale_month_sql(_COVERED_SALES, "if(mode = 'own', month(transactiondate), 10)"))} GROUP BY ALL"""
