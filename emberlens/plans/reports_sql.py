"""DuckDB SQL equivalents of the model performance page jobs."""

from emberlens.functions.features import DERIVED_FEATURES


def json_number(value: str) -> str:
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(({value}) ->> '$' AS DOUBLE), NULL)"


def _json_string(value: str) -> str:
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def _json_array(value: str) -> str:
    return f"if(json_type({value}) = 'ARRAY', json_extract({value}, '$[*]'), NULL)"


def _unnest_json_array(value: str) -> str:
    return f"unnest({_json_array(value)}) AS item, generate_subscripts({_json_array(value)}, 1)::INT AS place"


def _unnest_json_object(value: str) -> str:
    return f"unnest(json_keys({value})) AS name, unnest(json_extract({value}, '$.*')) AS member"


def _json_field(value: str, key: str) -> str:
    return f"json_extract({value}, '$.*')[list_position(json_keys({value}), {key})]"


REPORTS = """
    reports AS (
        FROM (SELECT report_id, try_cast(body AS JSON) AS report FROM run_reports)
        WHERE json_type(report) = 'OBJECT')"""

_FOLDS = f"""
    folds AS (
        SELECT report_id, (row_number() OVER (PARTITION BY report_id ORDER BY place))::INT AS fold,
            {json_number("item")} AS score, score >= coalesce({json_number("report -> 'cv_mean'")}, 0) AS at_or_above_mean
        FROM (SELECT *, {_unnest_json_array("report -> 'cv_fold_scores'")} FROM reports) WHERE score IS NOT NULL)"""

_LEVELS = f"""
    levels AS (
        SELECT report_id, place, {_json_string("item")} AS label,
            {_json_field("report -> 'classification_report'", "label")} AS scores, {json_number("scores -> 'f1-score'")} AS f1,
            CASE WHEN f1 >= 0.75 THEN 'great' WHEN f1 >= 0.55 THEN 'good' WHEN f1 < 0.55 THEN 'weak' END AS band
        FROM (SELECT *, {_unnest_json_array("report -> 'class_labels'")} FROM reports) WHERE label IS NOT NULL)"""


def _labels_in_band(band: str) -> str:
    return f"""coalesce(
        (SELECT list(label ORDER BY place) FROM levels WHERE report_id = r.report_id AND band = '{band}'), []
    ) AS {band}"""


MODEL_PAGE_SCORECARD = f"""
    WITH {REPORTS}, {_FOLDS}, {_LEVELS}
    SELECT report_id, coalesce({_json_string("report -> 'winning_model'")}, '') AS winner,
        100 * {json_number("report -> 'accuracy'")} AS accuracy_pct, 100 * {json_number("report -> 'macro_f1'")} AS macro_f1_pct,
        100 * coalesce({json_number("report -> 'cv_mean'")}, 0) AS cv_mean_pct,
        100 * coalesce({json_number("report -> 'cv_std'")}, 0) AS cv_std_pct,
        (SELECT count(*)::INT FROM folds WHERE report_id = r.report_id) AS folds,
        (SELECT count(*)::INT FROM folds WHERE report_id = r.report_id AND at_or_above_mean) AS folds_at_or_above_mean,
        {_labels_in_band("great")}, {_labels_in_band("good")}, {_labels_in_band("weak")}
    FROM reports AS r"""

REPORT_FOLD_SCORES = f"""
    WITH {REPORTS}, {_FOLDS}
    SELECT report_id, fold, 100 * score AS score_pct, at_or_above_mean,
        greatest(0, min(100 * score) OVER run - 5) AS axis_low, least(100, max(100 * score) OVER run + 5) AS axis_high
    FROM folds WINDOW run AS (PARTITION BY report_id)"""

REPORT_LEVEL_SCORES = f"""
    WITH {REPORTS}, {_LEVELS}
    SELECT report_id, place AS position, label,
        {json_number("scores -> 'precision'")} AS precision, {json_number("scores -> 'recall'")} AS recall, f1,
        trunc({json_number("scores -> 'support'")})::BIGINT AS support, band
    FROM levels"""

REPORT_LEADERBOARD_LONG = f"""
    WITH {REPORTS},
    models AS (
        SELECT report_id, name AS model, {json_number("member -> 'macro_f1'")} AS macro_f1,
            {json_number("member -> 'accuracy'")} AS accuracy,
            coalesce(name = {_json_string("report -> 'winning_model'")}, false) AS is_winner
        FROM (SELECT *, {_unnest_json_object("report -> 'leaderboard'")} FROM reports))
    SELECT report_id, model, unnest(['macro_f1', 'accuracy']) AS metric,
        100 * unnest([macro_f1, accuracy]) AS score_pct, position, is_winner
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY report_id ORDER BY macro_f1 DESC NULLS LAST, model))::INT AS position
        FROM models)"""

REPORT_CONFUSION_PERCENT = f"""
    WITH {REPORTS},
    matrices AS (
        SELECT report_id, [{_json_string("label")} FOR label IN {_json_array("report -> 'class_labels'")}] AS labels,
            [[if(json_type(cell) IN ('BIGINT', 'UBIGINT'), try_cast(cell AS BIGINT), NULL) FOR cell IN {_json_array("line")}]
                FOR line IN {_json_array("report -> 'confusion_matrix'")}] AS matrix
        FROM reports),
    lines AS (
        SELECT report_id, labels, unnest(labels) AS actual, unnest(matrix) AS counts FROM matrices
        WHERE list_unique(labels) = len(labels) AND len(matrix) = len(labels)
            AND len([1 FOR line IN matrix IF len(line) = len(labels) AND list_count(line) = len(line)]) = len(labels))
    SELECT report_id, actual, unnest(labels) AS predicted, unnest(counts) AS n,
        100 * unnest(counts) / nullif(list_sum(counts), 0) AS row_percent
    FROM lines"""

REPORT_TOP_IMPORTANCES = rf"""
    WITH {REPORTS}
    SELECT report_id, place AS position, {_json_string("item -> 'feature'")} AS feature,
        array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(replace(feature, '_', ' '), '\pL+|\PL+')], ''
        ) AS label,
        if(feature IN {DERIVED_FEATURES}, 'Engineered', 'Original') AS kind,
        {json_number("item -> 'importance'")} AS importance, {json_number("item -> 'std'")} AS std
    FROM (SELECT report_id, {_unnest_json_array("report -> 'permutation_importance'")} FROM reports) WHERE place <= 15"""

REPORT_SEARCH_RESULTS = f"""
    WITH {REPORTS},
    searches AS (
        SELECT *, {_json_field("report -> 'best_params'", "name")} AS settings, {_unnest_json_array("member -> 'mean_cv_scores'")}
        FROM (SELECT *, {_unnest_json_object("report -> 'search_scores'")} FROM reports)),
    draws AS (
        SELECT *, {json_number("item")} AS mean_f1, {json_number(_json_array("member -> 'std_cv_scores'") + "[place]")} AS std_f1,
            mean_f1 IS NOT NULL
                AND row_number() OVER (PARTITION BY report_id, name ORDER BY mean_f1 DESC NULLS LAST, place) = 1
                AS is_best
        FROM searches)
    SELECT report_id, name AS model, place AS draw, mean_f1, std_f1, is_best,
        if(is_best AND json_type(settings) = 'OBJECT', list_sort(json_keys(settings)), NULL) AS setting_names,
        [{json_number(_json_field("settings", "setting"))} FOR setting IN setting_names] AS setting_values
    FROM draws"""

REPORT_BEST_SETTINGS = f"""
    WITH {REPORTS},
    tuned AS (
        SELECT report_id, name AS model, member AS settings
        FROM (SELECT report_id, {_unnest_json_object("report -> 'best_params'")} FROM reports))
    SELECT report_id, model, name AS setting, {json_number("member")} AS value
    FROM (SELECT report_id, model, {_unnest_json_object("settings")} FROM tuned)"""
