"""DuckDB SQL reference queries for the cleaning jobs."""

from emberlens.plans.shared_sql import (
    CLEANED,
    DEDUPLICATED,
    FENCES,
    IS_OUTLIER,
    RESPONSES,
    unpivot,
)
from emberlens.schema import ANSWERS, FENCE_COLUMNS

MISSING_VALUE_REPORT = f"""
    WITH {RESPONSES}
    SELECT column_name, count(*) AS missing FROM {unpivot("responses", ANSWERS, "VARCHAR")}
    WHERE value IS NULL GROUP BY column_name"""

DEDUP_RESPONSES = f"WITH {DEDUPLICATED} SELECT * FROM deduplicated"

IQR_FENCES = f"""
    WITH {FENCES}
    SELECT column_name, q1, q3, low, high, count(*) FILTER {IS_OUTLIER} AS outliers,
        outliers / nullif(count(employee_id), 0) AS outlier_share
    FROM fences LEFT JOIN {unpivot("deduplicated", FENCE_COLUMNS)} USING (column_name)
    GROUP BY column_name, q1, q3, low, high"""

REMOVE_OUTLIERS = f"WITH {CLEANED} SELECT * FROM cleaned"

CLEANING_FUNNEL = f"""
    WITH {CLEANED}
    SELECT rows_in, rows_in - rows_deduped AS duplicates, rows_deduped, rows_deduped - rows_cleaned AS outliers,
        outliers / nullif(rows_deduped, 0) AS outlier_share, rows_cleaned,
        rows_cleaned - rows_for_training AS unlabelled, rows_for_training
    FROM (SELECT
        (SELECT count(*) FROM responses) AS rows_in, (SELECT count(*) FROM deduplicated) AS rows_deduped,
        (SELECT count(*) FROM cleaned) AS rows_cleaned, (SELECT count(*) FROM training) AS rows_for_training)"""

PREPARE_TRAINING_TABLE = f"WITH {CLEANED} SELECT * FROM training"
