"""DuckDB reference SQL for the ``classification`` queries that do not fit a model."""

_MODEL_KEYS = "project_name, run_stamp, role"

# AUC is computed from mid-ranks here, as in the Mann-Whitney U test.
_METRICS_CTES = f"""
    scores AS (
        SELECT project_name, run_stamp, class_label AS label,
               unnest(['challenger', 'champion']) AS role,
               unnest([challenger_score, champion_score]) AS score
        FROM validation_scores
    ), usable AS (
        SELECT *, rank() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {_MODEL_KEYS}, score) - 1) / 2 AS mid_rank
        FROM scores WHERE label IN (0, 1) AND isfinite(score)
    ), metrics AS (
        SELECT {_MODEL_KEYS},
               count(*) FILTER (score >= 0.9 AND label = 1) AS tp,
               count(*) FILTER (score >= 0.9 AND label = 0) AS fp,
               count(*) FILTER (score < 0.9 AND label = 1) AS fn,
               count(*) FILTER (score < 0.9 AND label = 0) AS tn,
               tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
               tp + fn AS n_positive, fp + tn AS n_negative,
               (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc,
               2 * auc - 1 AS gini
        FROM (SELECT DISTINCT {_MODEL_KEYS} FROM scores) LEFT JOIN usable USING ({_MODEL_KEYS})
        GROUP BY {_MODEL_KEYS}
    )"""

PRECISION_RECALL = f"""
    WITH {_METRICS_CTES} SELECT {_MODEL_KEYS}, tp, fp, fn, tn, precision, recall FROM metrics
"""

AUC_GINI = f"""
    WITH {_METRICS_CTES}
    SELECT {_MODEL_KEYS}, n_positive, n_negative, round(auc, 9) AS auc, round(gini, 9) AS gini
    FROM metrics
"""

ROC_CURVE = f"""
    WITH {_METRICS_CTES}
    SELECT DISTINCT {_MODEL_KEYS}, score AS threshold,
           (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
           tp / nullif(sum(label) OVER whole, 0) AS tpr,
           fp / nullif(sum(1 - label) OVER whole, 0) AS fpr
    FROM usable WINDOW whole AS (PARTITION BY {_MODEL_KEYS}), above AS (whole ORDER BY score DESC)
"""

CHAMPION_CHALLENGER = f"""
    WITH {_METRICS_CTES}, champions AS (
        SELECT project_name, run_stamp, precision, recall, n_positive + n_negative = 0 AS cold,
               if(cold, 0, auc) AS auc, if(cold, 0, gini) AS gini
        FROM metrics WHERE role = 'champion'
    )
    SELECT project_name, run_stamp,
           round(a.precision, 9) AS challenger_precision, round(a.recall, 9) AS challenger_recall,
           round(a.auc, 9) AS challenger_auc, round(a.gini, 9) AS challenger_gini,
           round(b.precision, 9) AS champion_precision, round(b.recall, 9) AS champion_recall,
           round(b.auc, 9) AS champion_auc, round(b.gini, 9) AS champion_gini, cold AS cold_start,
           if(a.precision > b.precision AND a.recall > b.recall AND a.auc > b.auc
              AND a.gini > b.gini, 'challenger', 'champion') AS best_model
    FROM metrics a JOIN champions b USING (project_name, run_stamp) WHERE a.role = 'challenger'
"""
