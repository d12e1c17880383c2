"""The CSV ingestion jobs in DuckDB SQL."""

from emberlens.functions.csv_fields import MISSING_MARKERS
from emberlens.schema import RESPONSE_SCHEMA

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NAMES = list(RESPONSE_SCHEMA)
_KINDS = list(RESPONSE_SCHEMA.values())

FIELDS = rf"""
    lines AS (
        SELECT *, regexp_full_match(line, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') AS is_well_quoted,
            regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1) AS raw_fields
        FROM survey_lines WHERE line_no != 1 AND line != ''),
    fields AS (
        SELECT line_id, file_name, place, {_NAMES}[place] AS column_name, {_KINDS}[place] AS kind,
            if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS field,
            field IN {MISSING_MARKERS} AS is_missing,
            regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AS is_number,
            if(is_missing, NULL, field) AS as_string,
            if(regexp_full_match(field, '-?[0-9]+(\.0+)?'), try_cast(split_part(field, '.', 1) AS BIGINT), NULL)
                AS as_bigint,
            if(is_number AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) AS as_double
        FROM (
            SELECT *, unnest(raw_fields) AS raw, generate_subscripts(raw_fields, 1) AS place
            FROM lines WHERE is_well_quoted AND len(raw_fields) = 36)),
    faults AS (
        SELECT line_id,
            arg_min(column_name, place) FILTER (
                NOT is_missing AND (kind = 'bigint' AND as_bigint IS NULL OR kind = 'double' AND as_double IS NULL)
            ) AS bad_column,
            bool_or(place = 1 AND is_missing) AS lacks_id
        FROM fields GROUP BY line_id),
    accepted AS (
        SELECT line_id,
            {", ".join(f"max(as_{dtype}) FILTER (column_name = '{name}') AS {name}" for name, dtype in RESPONSE_SCHEMA.items())}
        FROM fields JOIN faults USING (line_id) WHERE bad_column IS NULL AND NOT lacks_id GROUP BY line_id)"""

INGEST_SURVEY_CSV = f"WITH {FIELDS} SELECT * FROM accepted"

CSV_REJECTED_LINES = f"""
    WITH {FIELDS}
    SELECT line_id, file_name, line_no,
        CASE WHEN NOT is_well_quoted THEN 'quoting' WHEN len(raw_fields) != 36 THEN 'field_count'
             WHEN bad_column IS NOT NULL THEN 'bad_number' WHEN lacks_id THEN 'missing_id' END AS reason,
        coalesce(bad_column, if(lacks_id, 'employee_id', NULL)) AS column_name
    FROM lines LEFT JOIN faults USING (line_id) WHERE reason IS NOT NULL"""

CSV_COLUMN_TYPES = f"""
    WITH {FIELDS}
    SELECT file_name, column_name,
        CASE WHEN bool_and(as_bigint IS NOT NULL AND NOT contains(field, '.')) THEN 'integer'
             WHEN bool_and(is_missing OR is_number) THEN 'float' ELSE 'text' END AS inferred,
        count(*) AS lines, count(*) FILTER (is_missing) AS missing
    FROM fields GROUP BY file_name, column_name"""
