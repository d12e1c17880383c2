"""DuckDB SQL reference queries for the voting and evaluation jobs."""

from emberlens.operators.voting import MEMBERS, MODELS
from emberlens.plans.shared_sql import PREDICTED, format_each
from emberlens.schema import LEVELS, PROBABILITY_COLUMNS

VOTES = f"""
    complete AS (
        FROM (
            SELECT DISTINCT * FROM member_scores WHERE member IN {MEMBERS}
                AND isfinite(p_high) AND isfinite(p_low) AND isfinite(p_moderate) AND isfinite(p_severe))
        QUALIFY count(*) OVER (PARTITION BY case_id) = 3),
    soft AS (SELECT case_id, {format_each("avg({0}) AS {0}", PROBABILITY_COLUMNS)} FROM complete GROUP BY case_id),
    weighted AS (
        SELECT case_id, {format_each("sum(if(member = 'sampled_trees', 0.4, 0.3) * {0}) AS {0}", PROBABILITY_COLUMNS)}
        FROM complete GROUP BY case_id)"""


def _scores_ctes(ensemble_cte: str) -> str:
    return f"""{VOTES},
        predictions AS (
            SELECT run_id, fold, actual, member AS model, {PREDICTED} AS predicted
            FROM (FROM complete UNION ALL BY NAME SELECT *, 'ensemble' AS member FROM {ensemble_cte})
            JOIN validation_cases USING (case_id) WHERE actual IN {LEVELS}),
        per_level AS (
            SELECT run_id, fold, model, label, count(*) FILTER (actual = predicted) AS hits,
                count(*) FILTER (actual = label) AS support, count(*) FILTER (predicted = label) AS claimed,
                if(hits = 0, 0, hits / claimed) AS precision, if(hits = 0, 0, hits / support) AS recall,
                2 * hits / (support + claimed) AS f1
            FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM predictions)
            GROUP BY run_id, fold, model, label),
        scores AS (
            SELECT run_id, fold, model, sum(support)::BIGINT AS cases, sum(hits) / cases AS accuracy,
                avg(f1) AS macro_f1, sum(f1 * support) / cases AS weighted_f1
            FROM per_level GROUP BY run_id, fold, model)"""


def _with_winner(table: str, metric: str) -> str:
    tie_breaker = f"list_position({list(MODELS)}, model)"
    return f"""
        SELECT * EXCLUDE (best),
            {tie_breaker} = min({tie_breaker}) FILTER ({metric} >= best - 1e-12) OVER (PARTITION BY run_id) AS is_winner
        FROM (SELECT *, max({metric}) OVER (PARTITION BY run_id) AS best FROM {table})"""


SOFT_VOTE = f"WITH {VOTES} SELECT *, {PREDICTED} AS predicted FROM soft"

WEIGHTED_VOTE = f"WITH {VOTES} SELECT *, {PREDICTED} AS predicted FROM weighted"

CONFUSION_MATRIX = f"""
    WITH {_scores_ctes("soft")},
    holdout AS (FROM predictions WHERE fold = 0 AND model = 'ensemble'),
    grid AS (
        SELECT *, unnest({list(LEVELS)}) AS predicted
        FROM (SELECT DISTINCT run_id, unnest({list(LEVELS)}) AS actual FROM holdout))
    SELECT run_id, actual, predicted, count(model) AS n,
        100 * n / nullif(sum(count(model)) OVER (PARTITION BY run_id, actual), 0) AS row_percent
    FROM grid LEFT JOIN holdout USING (run_id, actual, predicted) GROUP BY run_id, actual, predicted"""

CLASSIFICATION_REPORT = f"""
    WITH {_scores_ctes("soft")},
    holdout AS (FROM per_level JOIN scores USING (run_id, fold, model) WHERE fold = 0 AND model = 'ensemble')
    SELECT run_id, label, precision, recall, f1, support,
        CASE WHEN f1 >= 0.75 THEN 'great' WHEN f1 >= 0.55 THEN 'good' ELSE 'weak' END AS band, accuracy
    FROM holdout
    UNION ALL SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), cases, NULL, accuracy
    FROM holdout GROUP BY run_id, cases, accuracy
    UNION ALL SELECT run_id, 'weighted avg', {format_each("sum({0} * support) / cases", ("precision", "recall", "f1"))},
        cases, NULL, accuracy
    FROM holdout GROUP BY run_id, cases, accuracy"""

HOLDOUT_LEADERBOARD = f"""
    WITH {_scores_ctes("soft")} {_with_winner("(SELECT * EXCLUDE (fold) FROM scores WHERE fold = 0)", "macro_f1")}"""

HOLDOUT_SCORES_BY_MODEL = f"""
    SELECT run_id, metric, {format_each("max(score) FILTER (model = '{0}') AS {0}", MODELS)}
    FROM (
        SELECT *, unnest(['accuracy', 'macro_f1', 'weighted_f1']) AS metric,
            unnest([accuracy, macro_f1, weighted_f1]) AS score
        FROM ({HOLDOUT_LEADERBOARD}))
    GROUP BY run_id, metric"""

CV_LEADERBOARD = f"""
    WITH {_scores_ctes("weighted")},
    averages AS (
        SELECT run_id, model, count(*)::INT AS folds, avg(accuracy) AS mean_accuracy, avg(macro_f1) AS mean_f1,
            stddev_pop(macro_f1) AS std_f1
        FROM scores WHERE fold != 0 GROUP BY run_id, model)
    {_with_winner("averages", "mean_f1")}"""

BEST_MEMBER_FOLD_SCORES = f"""
    WITH {_scores_ctes("soft")},
    members AS ({_with_winner("(FROM scores WHERE fold = 0 AND model != 'ensemble')", "macro_f1")})
    SELECT run_id, fold, model AS member, macro_f1, avg(macro_f1) OVER run AS mean_f1,
        stddev_pop(macro_f1) OVER run AS std_f1, macro_f1 >= mean_f1 - 1e-12 AS at_or_above_mean
    FROM scores SEMI JOIN (FROM members WHERE is_winner) USING (run_id, model)
    WHERE fold != 0 WINDOW run AS (PARTITION BY run_id)"""
