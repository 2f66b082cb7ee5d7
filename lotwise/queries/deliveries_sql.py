"""DuckDB reference SQL for the delivery ingestion queries."""

from pyspark.sql.types import StructType

from lotwise.queries.common_sql import DATE_PARTS, SALES, SNAPSHOTS, decimal, integer
from lotwise.queries.features_sql import PROPERTY_FEATURES
from lotwise.queries.scoring_sql import score_rows_sql, with_sale_month_sql
from lotwise.schema import SALES_SCHEMA, SNAPSHOT_SCHEMA

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _csv_ctes_sql(table: str) -> str:
    """Return CTEs that parse a table of raw CSV lines into `headers` and well-formed `records`."""
    return f"""
    split AS MATERIALIZED (
        SELECT *, [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM {table} WHERE regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')),
    headers AS (SELECT file_name, line_text AS header_text, fields AS names FROM split WHERE line_no = 1),
    records AS (
        SELECT file_name, line_no, names, [if(f IN ('', 'NA', 'NaN', 'NULL'), NULL, f) FOR f IN fields] AS texts
        FROM split JOIN headers USING (file_name)
        WHERE line_no <> 1 AND line_text NOT IN ('', header_text) AND len(fields) = len(names))"""


def _parse_date_sql(text: str) -> str:
    has_date_format = f"regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND trim({text}) >= '0001'"
    return f"CASE WHEN {has_date_format} THEN TRY_CAST(trim({text}) AS DATE) END"


def _valid_records_sql(table: str, schema: StructType) -> str:
    parsers = {
        "bigint": integer,
        "double": decimal,
        "date": _parse_date_sql,
        "string": str,
    }
    raw_exprs = {
        name: f"texts[list_position(names, '{name}')]" for name in schema.names
    }
    parsed_exprs = {
        field.name: parsers[field.dataType.simpleString()](raw_exprs[field.name])
        for field in schema
    }
    return f"""
    WITH {_csv_ctes_sql(table)}
    SELECT file_name, line_no, file_name[-8:-5]::INT AS snapshot_year,
        {", ".join(f"{parsed_expr} AS {name}" for name, parsed_expr in parsed_exprs.items())}
    FROM records
    WHERE parcelid IS NOT NULL
        AND {" AND ".join(f"({raw_expr} IS NULL) = ({name} IS NULL)" for name, raw_expr in raw_exprs.items())}"""


DELIVERED_PARCELS = _valid_records_sql("property_csv_lines", SNAPSHOT_SCHEMA)

DELIVERED_SALES = _valid_records_sql("train_csv_lines", SALES_SCHEMA)

INFERRED_SCHEMAS = " UNION ALL ".join(f"""(
    WITH {_csv_ctes_sql(table)},
    cells AS (
        SELECT file_name, column_no, column_name, line_no, texts[column_no] AS text
        FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
        LEFT JOIN records USING (file_name))
    SELECT '{table}' AS source_table, file_name, column_no::INT AS column_no, column_name,
        CASE WHEN count(line_no) > 0 AND count({integer("text")}) = count(line_no) THEN 'bigint'
            WHEN count({decimal("text")}) = count(text) THEN 'double' ELSE 'string' END AS inferred_type,
        count(line_no) AS record_count, count(line_no) - count(text) AS null_count
    FROM cells GROUP BY ALL)""" for table in ("property_csv_lines", "train_csv_lines"))

_LATEST_RECORDS = f"""(
    SELECT * EXCLUDE (file_name, line_no), file_name AS source_file FROM ({DELIVERED_PARCELS})
    QUALIFY row_number() OVER (PARTITION BY snapshot_year, parcelid ORDER BY file_name DESC, line_no DESC) = 1)"""

CORRECTED_SNAPSHOTS = f"""
WITH latest AS {_LATEST_RECORDS}
SELECT * FROM latest
UNION ALL SELECT *, NULL FROM {SNAPSHOTS} p ANTI JOIN latest USING (snapshot_year, parcelid)"""

APPENDED_SALES = f"""
SELECT s.snapshot_year, s.parcelid, transactiondate, logerror, {DATE_PARTS},
    p.parcelid IS NOT NULL AS has_parcel, regionidzip, file_name AS source_file
FROM (FROM {SALES} UNION ALL BY NAME FROM ({DELIVERED_SALES})) s
LEFT JOIN {SNAPSHOTS} p ON (s.snapshot_year, s.parcelid) = (p.snapshot_year, p.parcelid)"""

_REPLACED_PARCELS = (
    f"(FROM {SNAPSHOTS} p SEMI JOIN latest USING (snapshot_year, parcelid))"
)
RESCORED_PARCELS = f"""
WITH latest AS MATERIALIZED {_LATEST_RECORDS}
SELECT snapshot_year, parcelid, o.rounded AS old_prediction, n.rounded AS new_prediction
FROM {score_rows_sql(with_sale_month_sql("latest", "10"))} n
LEFT JOIN {score_rows_sql(with_sale_month_sql(_REPLACED_PARCELS, "10"))} o USING (snapshot_year, parcelid)"""

# The reference SQL computes neighbor means for 2016 and 2017 only, although deliveries may include other years.
_CORRECTED_FEATURES = PROPERTY_FEATURES.replace(SNAPSHOTS, "corrected").replace(
    "properties_", "corrected_"
)
REFRESHED_FEATURES = f"""
WITH corrected AS MATERIALIZED (SELECT * EXCLUDE (source_file) FROM ({CORRECTED_SNAPSHOTS})),
corrected_2016 AS (SELECT * EXCLUDE (snapshot_year) FROM corrected WHERE snapshot_year = 2016),
corrected_2017 AS (SELECT * EXCLUDE (snapshot_year) FROM corrected WHERE snapshot_year = 2017),
porch_fields AS (
    WITH {_csv_ctes_sql("property_csv_lines")}
    SELECT file_name, line_no, texts[list_position(names, 'porchcnt')] AS porch_text FROM records),
porches AS (
    SELECT snapshot_year, parcelid, {decimal("porch_text")} AS porchcnt
    FROM ({DELIVERED_PARCELS}) JOIN porch_fields USING (file_name, line_no)
    QUALIFY row_number() OVER (PARTITION BY snapshot_year, parcelid ORDER BY file_name DESC, line_no DESC) = 1),
sale_counts AS (
    SELECT snapshot_year, parcelid, count(*) AS sales
    FROM (FROM {SALES} UNION ALL BY NAME FROM ({DELIVERED_SALES})) GROUP BY ALL)
SELECT f.*, porchcnt, coalesce(sales, 0) AS sale_count
FROM ({_CORRECTED_FEATURES}) f
LEFT JOIN porches USING (snapshot_year, parcelid) LEFT JOIN sale_counts USING (snapshot_year, parcelid)"""
