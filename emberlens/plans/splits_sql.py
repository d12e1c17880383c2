"""DuckDB SQL equivalent of the class weights job. The random splits have no SQL equivalent."""

from emberlens.plans.shared_sql import RESPONSES

LEVEL_INDEX_AND_WEIGHTS = f"""
    WITH {RESPONSES}
    SELECT employee_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_index,
        count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
    FROM labelled"""
