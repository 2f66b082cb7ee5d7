"""DuckDB reference SQL for the final tables of the streaming jobs."""

from lotwise.queries.common_sql import DATE_PARTS, SALES, SNAPSHOTS
from lotwise.queries.scoring_sql import (
    SCORED_SALES,
    score_rows_sql,
    with_sale_month_sql,
)
from lotwise.queries.spatial_sql import NEAREST_AREAS

TRAINING_ROWS = f"""
SELECT s.snapshot_year, s.parcelid, logerror, {DATE_PARTS}, p.parcelid IS NOT NULL AS has_parcel,
    regionidzip, yearbuilt, calculatedfinishedsquarefeet, taxvaluedollarcnt,
    coalesce(abs(logerror) <= 0.4, false) AS trainable
FROM {SALES} s LEFT JOIN {SNAPSHOTS} p ON (s.snapshot_year, s.parcelid) = (p.snapshot_year, p.parcelid)"""

MONTHLY_LABEL_STATS = f"""
SELECT coalesce(strftime(transactiondate, '%Y%m')::INT, 0) AS sale_period, count(*) AS sale_count,
    count(logerror) AS label_count, count(*) FILTER (abs(logerror) > 0.4) AS outlier_count,
    avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM {SALES} GROUP BY ALL"""

WEEKLY_MODEL_ERROR = f"""
SELECT date_trunc('week', transactiondate)::DATE AS week_start, count(*) AS sale_count,
    avg(abs(prediction - logerror)) AS mae
FROM {SCORED_SALES} WHERE transactiondate IS NOT NULL GROUP BY ALL"""

SCORED_PARCELS = f"""
SELECT parcelid, area_id, rounded AS prediction
FROM {score_rows_sql(with_sale_month_sql("(SELECT 2017 AS snapshot_year, * FROM properties_2017)", "10"))}
JOIN ({NEAREST_AREAS}) USING (snapshot_year, parcelid)"""

CURRENT_PARCELS = f"""
SELECT parcelid, snapshot_year, min(snapshot_year) OVER parcel AS first_year, * EXCLUDE (parcelid, snapshot_year)
FROM {SNAPSHOTS} WINDOW parcel AS (PARTITION BY parcelid) QUALIFY snapshot_year = max(snapshot_year) OVER parcel"""
