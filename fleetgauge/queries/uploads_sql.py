"""DuckDB SQL equivalents of the upload queries."""

from fleetgauge.queries.common_sql import (
    ENTRY_COLUMNS_SQL,
    KPI_RATIOS,
    KPI_SUMS,
    LOG,
    OVERVIEW,
)
from fleetgauge.schema import ALL_FIELDS, MEASURES, REQUIRED_FIELDS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_REQUIRED_HEADERS = [field.csv_name for field in REQUIRED_FIELDS]
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def _split_csv_line_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN [
        if(part LIKE '"%', replace(part[2:-2], '""', '"'), part)
        FOR part IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)] END"""


def _null_if_missing_sql(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {text} END"


_HEADERS = f"""(
    SELECT upload_id, coalesce({_split_csv_line_sql("header")}, []) AS names
    FROM (
        SELECT upload_id, nullif(regexp_replace(header_line, '^' || chr(65279), ''), '') AS header
        FROM fuel_uploads))"""
_RAW_COLUMNS = ", ".join(
    _null_if_missing_sql(f"parts[list_position(names, '{field.csv_name}')]")
    + f" AS {field.name}"
    for field in ALL_FIELDS
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT (regexp_full_match({name}, '{_NUMBER_PATTERN}') AND ({name} IS NULL OR isfinite(TRY_CAST({name} AS DOUBLE)) IS TRUE))"
    for name in MEASURES
)
_VALIDATED_LINES = rf"""(
    SELECT *, CASE
        WHEN list_has_all(names, {_REQUIRED_HEADERS}) IS NOT TRUE THEN 'bad_header'
        WHEN len(parts) IS DISTINCT FROM len(names) THEN 'bad_shape'
        WHEN NOT regexp_full_match(entry_date, '\d\d\d\d-\d\d-\d\d')
            OR TRY_CAST(entry_date AS DATE)::VARCHAR IS DISTINCT FROM entry_date THEN 'bad_date'
        WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
        WHEN is_fraud NOT IN ('0', '1') THEN 'bad_label' END AS reason
    FROM (
        SELECT *, {_RAW_COLUMNS}
        FROM (SELECT *, {_split_csv_line_sql("line_text")} AS parts FROM upload_lines LEFT JOIN {_HEADERS} USING (upload_id))
        WHERE replace(line_text, ' ', '') <> ''))"""
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST({field.name} AS {field.sql_type}) AS {field.name}"
    for field in ALL_FIELDS
)

INGEST_FUEL_UPLOADS = (
    f"SELECT upload_id, {_TYPED_COLUMNS} FROM {_VALIDATED_LINES} WHERE reason IS NULL"
)

REJECTED_UPLOAD_LINES = f"""
SELECT line_id, upload_id, line_no, reason, line_text FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""

VALIDATE_UPLOAD_HEADERS = f"""
SELECT upload_id, list_has_all(names, {_REQUIRED_HEADERS}) AS is_valid, list_contains(names, 'Is_Fraud') AS has_label,
    nullif(array_to_string([name FOR name IN {_REQUIRED_HEADERS} IF NOT list_contains(names, name)], ','), '')
        AS missing_columns,
    len([name FOR name IN names IF NOT list_contains({[*_REQUIRED_HEADERS, "Is_Fraud"]}, name)])::INT AS other_columns,
    (SELECT count(*) FROM upload_lines
        WHERE upload_lines.upload_id = headers.upload_id AND replace(line_text, ' ', '') <> '') AS data_lines
FROM {_HEADERS} headers
"""

UPLOAD_KPIS = f"""
SELECT upload_id, {OVERVIEW}, {KPI_SUMS}, {KPI_RATIOS},
    CASE WHEN list_contains(names, 'Is_Fraud') THEN count(*) FILTER (is_fraud = 1) END AS fraud_labels
FROM ({INGEST_FUEL_UPLOADS}) JOIN {_HEADERS} USING (upload_id) GROUP BY upload_id, names
"""

REPEATED_UPLOADS = """
SELECT upload_id,
    first(upload_id) OVER (PARTITION BY header_line, texts ORDER BY uploaded_at, upload_id) AS original_upload_id,
    len(texts) AS line_count
FROM fuel_uploads
JOIN (SELECT upload_id, list(line_text ORDER BY line_no, line_id) AS texts FROM upload_lines GROUP BY 1)
    USING (upload_id)
QUALIFY upload_id <> original_upload_id
"""

BOOK_UPLOADS_INTO_LOG = f"""
SELECT *, NULL::BIGINT AS upload_id, NULL::INT AS line_no FROM {LOG}
UNION ALL
SELECT (SELECT coalesce(max(entry_id), 0) FROM (SELECT entry_id FROM fuel_log UNION SELECT entry_id FROM fuel_feed))
    + row_number() OVER (ORDER BY uploaded_at, upload_id, line_no, line_id), {_TYPED_COLUMNS}, upload_id, line_no
FROM {_VALIDATED_LINES} JOIN fuel_uploads USING (upload_id)
WHERE reason IS NULL AND upload_id NOT IN (SELECT upload_id FROM ({REPEATED_UPLOADS}))
"""

EXPORT_FUEL_LOG = f"SELECT {ENTRY_COLUMNS_SQL}, is_fraud FROM {LOG}"
