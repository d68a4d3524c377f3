"""DuckDB reference SQL for the ``monitoring`` queries, using the standard metric definitions."""

from collections.abc import Sequence

from modelyard.plans.projects import FRAUD, INCOME
from modelyard.queries.inputs_sql import (
    INCOME_CATEGORIES,
    INCOME_DAYS,
    INCOME_FEATURES,
    MISSING_PAYMENT_CELLS,
    PAYMENT_DAYS,
    PAYMENT_FEATURES,
    cells,
    filled_series_ctes,
)

PAYMENT_CELLS_CTE = f"""cells AS (
    SELECT * FROM ({cells("card_transactions", "dt", PAYMENT_FEATURES, "DOUBLE")})
    WHERE isfinite(value))"""

# Computes value counts and proportions for both samples, and their Hellinger distance.
# Requires a sides(check_id, feature, side, value) CTE.
HELLINGER_CTES = """
    counts AS (
        SELECT check_id, feature, value,
               count(*) FILTER (side = 'p') AS p, count(*) FILTER (side = 'q') AS q
        FROM sides WHERE value IS NOT NULL GROUP BY ALL
    ), shares AS (
        SELECT *, p / nullif(sum(p) OVER f, 0) AS p_share, q / nullif(sum(q) OVER f, 0) AS q_share
        FROM counts WINDOW f AS (PARTITION BY check_id, feature)
    ), hellinger AS (
        SELECT check_id, feature, count(*) AS n_categories,
               least(count(*) FILTER (p > 0), count(*) FILTER (q > 0)) AS fewest_values,
               round(sqrt(sum((sqrt(p_share) - sqrt(q_share)) ** 2) / 2), 6) AS hellinger
        FROM shares GROUP BY ALL
    )"""


def _earth_mover_ctes(numeric_predicate: str = "true") -> str:
    """Build trimmed range and earth mover's distance CTEs for numeric features in ``counts``."""
    return f"""
    numbers AS (SELECT * REPLACE (try_cast(value AS DOUBLE) AS value) FROM counts WHERE {numeric_predicate}),
    ranges AS (
        SELECT check_id, feature, sum(p) > 0 AND sum(q) > 0 AS comparable,
               list(value ORDER BY value)[floor(0.03 * count(*))::INT + 1] AS lo,
               list(value ORDER BY value)[floor(0.97 * count(*))::INT + 1] AS hi,
               min(value) FILTER (p > 0) > max(value) FILTER (q > 0)
               OR min(value) FILTER (q > 0) > max(value) FILTER (p > 0) AS disjoint
        FROM numbers GROUP BY check_id, feature
    ), strips AS (
        SELECT check_id, feature, (lead(value) OVER rising - value) * abs(
                   sum(p) OVER rising / nullif(sum(p) OVER whole, 0)
                   - sum(q) OVER rising / nullif(sum(q) OVER whole, 0)) AS area
        FROM numbers JOIN ranges USING (check_id, feature) WHERE value BETWEEN lo AND hi
        WINDOW whole AS (PARTITION BY check_id, feature), rising AS (whole ORDER BY value)
    ), earth_mover AS (
        SELECT check_id, feature, lo, hi,
               CASE WHEN disjoint THEN 1 WHEN lo = hi THEN 0
                    ELSE round(sum(area) / (hi - lo), 6) END AS earth_mover
        FROM ranges JOIN strips USING (check_id, feature) WHERE comparable
        GROUP BY check_id, feature, lo, hi, disjoint
    )"""


def _day_over_day_cte(days: Sequence[str]) -> str:
    return f"""checks AS (
        SELECT day AS check_id, day AS p_day, (day::DATE - 1)::VARCHAR AS q_day
        FROM (SELECT unnest({list(days)}) AS day))"""


def comparison_sides_ctes(features: str) -> str:
    """Build CTEs for both samples and all check/feature pairs from ``checks`` and ``cells``."""
    return f"""
    sides AS (
        SELECT check_id, feature, 'p' AS side, value FROM checks JOIN cells ON dt = p_day
        UNION ALL SELECT check_id, feature, 'q', value FROM checks JOIN cells ON dt = q_day
    ), grid AS (SELECT *, unnest({features.split(", ")}) AS feature FROM checks)"""


def _income_comparison_ctes(days: Sequence[str], features: str) -> str:
    return f"""{_day_over_day_cte(days)},
        cells AS ({cells("income_records", "dt", features, "VARCHAR")}),
        {comparison_sides_ctes(features)}, {HELLINGER_CTES}"""


def _importances_cte(weights: dict[str, float]) -> str:
    return f"""importances AS (
        SELECT feature, weight / sqrt(sum(weight * weight) OVER ()) AS importance
        FROM (VALUES {", ".join(map(str, weights.items()))}) AS w(feature, weight))"""


_PAYMENT_DISTANCE_CTES = f"{PAYMENT_CELLS_CTE}, {comparison_sides_ctes(PAYMENT_FEATURES)}, {HELLINGER_CTES}, {_earth_mover_ctes()}"

# Produces one retraining decision per row of the ``checks`` CTE.
_PAYMENT_DECISION_CTES = f"""{_PAYMENT_DISTANCE_CTES}, {_importances_cte(FRAUD.drift.weights)},
    scored AS (
        SELECT check_id, importance, fewest_values < 5 AS is_cat,
               if(is_cat, hellinger, earth_mover) AS drift
        FROM hellinger JOIN earth_mover USING (check_id, feature) JOIN importances USING (feature)
        WHERE drift IS NOT NULL
    ), means AS (
        SELECT check_id, p_day, q_day,
               coalesce(avg(drift) FILTER (NOT is_cat), 0) AS num_drift,
               coalesce(avg(drift) FILTER (is_cat), 0) AS cat_drift,
               coalesce(sum(importance) FILTER (NOT is_cat), 0) AS num_importance,
               coalesce(sum(importance) FILTER (is_cat), 0) AS cat_importance,
               bool_or(drift >= if(is_cat, 0.5, 0.01)
                       AND importance >= if(is_cat, 0.5, 0.4)) AS critical
        FROM checks LEFT JOIN scored USING (check_id) GROUP BY ALL
    ), decisions AS MATERIALIZED (
        SELECT *, EXISTS (FROM card_transactions WHERE dt = p_day) AS has_rows,
               NOT (EXISTS (FROM card_transactions WHERE dt = p_day)
                    AND EXISTS (FROM card_transactions WHERE dt = q_day)) AS cold_start,
               if(num_drift >= 0.01 AND cat_drift >= 0.5, [1], [])
               || if(num_drift >= 0.01 AND num_importance >= cat_importance, [2], [])
               || if(cat_drift >= 0.5 AND cat_importance >= num_importance, [3], [])
               || if(critical, [4], []) AS rules
        FROM means
    )"""

_INCOME_NUMERIC_PREDICATE = "feature IN ('age', 'education_num', 'hours_per_week')"
_INCOME_REPORT_CTES = f"""{_income_comparison_ctes(INCOME_DAYS[1:], INCOME_FEATURES)}, {_earth_mover_ctes(_INCOME_NUMERIC_PREDICATE)},
    report AS (
        SELECT check_id AS dt, feature,
               if({_INCOME_NUMERIC_PREDICATE} AND fewest_values >= 50, 'numerical', 'categorical')
                   AS feature_type,
               if(feature_type = 'numerical', earth_mover, hellinger) AS drift
        FROM grid LEFT JOIN hellinger USING (check_id, feature)
        LEFT JOIN earth_mover USING (check_id, feature)
    )"""

DATA_QUALITY_CHECK = f"""
    WITH {_day_over_day_cte(PAYMENT_DAYS)}, days AS (
        SELECT dt, count(*) AS n, sum({MISSING_PAYMENT_CELLS})::BIGINT AS missing
        FROM card_transactions GROUP BY dt
    )
    SELECT check_id AS dt, coalesce(p.n, 0) AS p_rows, coalesce(q.n, 0) AS q_rows,
           100 * abs(p_rows - q_rows) / greatest(p_rows, q_rows, 1) AS row_gap,
           coalesce(p.missing, 0) AS p_missing, coalesce(q.missing, 0) AS q_missing,
           if(row_gap > 10, ['row_count'], []) || if(p_missing > 0, ['p_nulls'], [])
           || if(q_missing > 0, ['q_nulls'], []) AS reasons,
           len(reasons) = 0 AS passed
    FROM checks LEFT JOIN days p ON p.dt = p_day LEFT JOIN days q ON q.dt = q_day
"""

FEATURE_TYPES = f"""
    WITH {_income_comparison_ctes(INCOME_DAYS, INCOME_FEATURES)}, days AS (
        SELECT dt, feature, count(DISTINCT value) AS n, count(*) - count(value) AS nulls
        FROM cells GROUP BY ALL
    )
    SELECT check_id AS dt, feature, coalesce(p_n, 0) AS n_distinct, coalesce(nulls, 0) AS n_null,
           if(n_distinct <= 50, 'categorical', 'numerical') AS preprocess_type,
           CASE WHEN p_n IS NULL OR q_n IS NULL THEN NULL
                WHEN {_INCOME_NUMERIC_PREDICATE} AND least(p_n, q_n) >= 50 THEN 'numerical'
                ELSE 'categorical' END AS drift_type
    FROM grid
    LEFT JOIN (SELECT dt AS p_day, feature, n AS p_n, nulls FROM days) USING (p_day, feature)
    LEFT JOIN (SELECT dt AS q_day, feature, n AS q_n FROM days) USING (q_day, feature)
"""

CATEGORY_SHARES = f"""
    WITH {_income_comparison_ctes(INCOME_DAYS[1:], INCOME_CATEGORIES)}
    SELECT check_id AS dt, feature, value AS category, p AS p_count, q AS q_count, p_share, q_share,
           CASE WHEN q = 0 THEN 'new' WHEN p = 0 THEN 'gone' ELSE 'both' END AS presence
    FROM shares
"""

CATEGORICAL_DRIFT = f"""
    WITH {_income_comparison_ctes(INCOME_DAYS[1:], INCOME_CATEGORIES)}
    SELECT check_id AS dt, feature, coalesce(n_categories, 0) AS n_categories, hellinger AS drift
    FROM grid LEFT JOIN hellinger USING (check_id, feature)
"""

NUMERIC_DRIFT = f"""
    WITH {_day_over_day_cte(PAYMENT_DAYS[1:])}, {_PAYMENT_DISTANCE_CTES}
    SELECT check_id AS dt, feature, lo, hi, earth_mover AS drift
    FROM grid LEFT JOIN earth_mover USING (check_id, feature)
"""

DRIFT_HISTOGRAM = f"""
    WITH {_day_over_day_cte(PAYMENT_DAYS[1:])}, {_PAYMENT_DISTANCE_CTES}
    SELECT check_id AS dt, feature,
           if(lo = hi, 1, least(floor((value - lo) * 100 / (hi - lo)) + 1, 100))::INT AS bin,
           lo, hi, sum(p)::BIGINT AS p_count, sum(q)::BIGINT AS q_count
    FROM numbers JOIN ranges USING (check_id, feature) WHERE value BETWEEN lo AND hi GROUP BY ALL
"""

MIXED_DRIFT_REPORT = f"""
    WITH {_INCOME_REPORT_CTES}
    SELECT *, if(drift IS NULL, 'no_values', NULL) AS reason FROM report
    UNION ALL SELECT check_id, 'education', 'categorical', NULL, 'missing_column' FROM checks
"""

DRIFT_QUADRANTS = f"""
    WITH {_INCOME_REPORT_CTES}, {_importances_cte(INCOME.drift.weights)}, judged AS (
        SELECT *, drift >= if(feature_type = 'numerical', 0.01, 0.5) AS drifted,
               importance >= if(feature_type = 'numerical', 0.4, 0.5) AS important
        FROM report JOIN importances USING (feature)
    )
    SELECT dt, feature, feature_type, drift, importance,
           CASE WHEN drifted THEN if(important, 1, 2)
                WHEN NOT drifted THEN if(important, 4, 3) END AS quadrant
    FROM judged
"""

QUADRANT_FEATURE_LISTS = f"""
    SELECT dt, feature_type, quadrant, list(feature ORDER BY feature) AS features
    FROM ({DRIFT_QUADRANTS}) WHERE quadrant IS NOT NULL GROUP BY ALL
"""

RETRAIN_DECISION = f"""
    WITH {_day_over_day_cte(PAYMENT_DAYS)}, {_PAYMENT_DECISION_CTES}
    SELECT check_id AS dt, num_drift, cat_drift, num_importance, cat_importance, rules, cold_start,
           cold_start OR len(rules) > 0 AS retrain
    FROM decisions
"""

RETRAIN_BACKFILL = f"""
    WITH RECURSIVE checks AS (
        SELECT concat(p_day, q_day) AS check_id, * FROM (
            SELECT p_day, unnest([NULL] || {list(PAYMENT_DAYS)}) AS q_day
            FROM (SELECT unnest({list(PAYMENT_DAYS)}) AS p_day))
        WHERE q_day IS NULL OR q_day < p_day
    ), {_PAYMENT_DECISION_CTES}, walk AS (
        SELECT *, true AS retrain FROM decisions WHERE p_day = '{PAYMENT_DAYS[0]}'
        UNION ALL
        SELECT d.*, d.cold_start OR len(d.rules) > 0
        FROM walk w JOIN decisions d ON d.p_day::DATE = w.p_day::DATE + 1
         AND d.q_day IS NOT DISTINCT FROM if(w.retrain AND w.has_rows, w.p_day, w.q_day)
    )
    SELECT p_day AS dt, q_day AS baseline_dt, num_drift, retrain FROM walk
"""

PRODUCTION_DRIFT_SWEEP = f"""
    WITH serving AS (
        SELECT project_name,
               first(train_bq_path ORDER BY src_run_dt DESC, train_bq_path DESC NULLS LAST)
                   FILTER (tag = 'production') AS path
        FROM classifier_registry WHERE starts_with(project_name, 'fraud') GROUP BY project_name
    ), checks AS (
        SELECT project_name AS check_id, '{PAYMENT_DAYS[-1]}' AS p_day,
               if(starts_with(path, 'card_transactions/dt='), path[22:], NULL) AS q_day
        FROM serving
    ), {_PAYMENT_DECISION_CTES}
    SELECT check_id AS project_name, q_day AS baseline_dt, num_drift,
           cold_start OR len(rules) > 0 AS retrain
    FROM decisions
"""

SCORE_DRIFT = f"""
    WITH sides AS (
        SELECT [project_name, run_stamp] AS check_id, 'score' AS feature, side,
               if(isfinite(score), score, NULL) AS value
        FROM (SELECT *, unnest(['p', 'q']) AS side,
                     unnest([challenger_score, champion_score]) AS score FROM validation_scores)
    ), {HELLINGER_CTES}, {_earth_mover_ctes()}
    SELECT check_id[1] AS project_name, check_id[2] AS run_stamp,
           count(value) FILTER (side = 'p') AS n_challenger,
           count(value) FILTER (side = 'q') AS n_champion, max(earth_mover) AS drift
    FROM sides LEFT JOIN earth_mover USING (check_id) GROUP BY check_id
"""

SERIES_DRIFT = f"""
    WITH {filled_series_ctes("now")}, {filled_series_ctes("earlier", "loaded_at < '2022-05-13'")}, sides AS (
        SELECT table_name AS check_id, side, unnest(['value', 'date']) AS feature,
               unnest([row_count, snapshot_date - DATE '1970-01-01']) AS value
        FROM (SELECT *, 'p' AS side FROM now UNION ALL SELECT *, 'q' FROM earlier)
    ), {HELLINGER_CTES}, {_earth_mover_ctes()}
    SELECT check_id AS table_name, p_days, q_days,
           v.earth_mover AS value_drift, d.earth_mover AS date_drift,
           q_days = 0 OR coalesce(greatest(value_drift, date_drift) >= 0.00001, false) AS retrain
    FROM (SELECT check_id, sum(p)::INT AS p_days, sum(q)::INT AS q_days
          FROM counts WHERE feature = 'date' GROUP BY check_id)
    LEFT JOIN (FROM earth_mover WHERE feature = 'value') v USING (check_id)
    LEFT JOIN (FROM earth_mover WHERE feature = 'date') d USING (check_id)
"""

SERIES_QUALITY_CHECK = f"""
    SELECT table_name, p_days::BIGINT AS p_rows, q_days::BIGINT AS q_rows,
           100 * (p_days - q_days) / p_days AS row_gap, row_gap <= 10 AS passed
    FROM ({SERIES_DRIFT})
"""

RECOMMENDER_DRIFT_GATE = f"""
    WITH sides AS (
        SELECT unnest(['champion', 'challenger']) AS check_id, feature, 'p' AS side, value
        FROM (SELECT DISTINCT 'user' AS feature, user_id AS value FROM movie_ratings
              UNION ALL SELECT 'catalog', movie_title FROM movie_catalog)
        UNION ALL SELECT model, 'user', 'q', nullif(user_id, '<unknown>') FROM user_vectors
        UNION ALL SELECT model, 'catalog', 'q', nullif(movie_title, '<unknown>') FROM title_vectors
    ), {HELLINGER_CTES}
    SELECT check_id AS model, u.hellinger AS user_drift, c.hellinger AS catalog_drift,
           coalesce(n_new, 0) AS new_users, coalesce(n_gone, 0) AS gone_users,
           NOT coalesce(user_drift < 0.1 AND catalog_drift < 0.1, false) AS retrain
    FROM (SELECT unnest(['champion', 'challenger']) AS check_id)
    LEFT JOIN (FROM hellinger WHERE feature = 'user') u USING (check_id)
    LEFT JOIN (FROM hellinger WHERE feature = 'catalog') c USING (check_id)
    LEFT JOIN (SELECT check_id, count(*) FILTER (q = 0) AS n_new, count(*) FILTER (p = 0) AS n_gone
               FROM counts WHERE feature = 'user' GROUP BY check_id) USING (check_id)
"""
