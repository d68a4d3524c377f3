"""DuckDB reference SQL for the ``registry`` queries."""

from modelyard.queries.classification_sql import CHAMPION_CHALLENGER
from modelyard.queries.forecasting_sql import BEST_MODEL_PER_SERIES

CHAMPION_LOOKUP = """
    WITH sizes AS (
        SELECT project_name, count(tag) AS n_entries,
               count(*) FILTER (tag = 'production') AS n_production
        FROM (SELECT project_name, tag FROM classifier_registry
              UNION ALL SELECT project_name, NULL FROM validation_scores)
        GROUP BY project_name
    ), champions AS (
        FROM classifier_registry WHERE tag = 'production'
        QUALIFY row_number() OVER (PARTITION BY project_name
            ORDER BY src_run_dt DESC, train_job_id DESC, model_path DESC) = 1
    )
    SELECT project_name, n_entries, n_production, n_entries = 0 AS cold_start,
           src_run_dt, train_job_id, model_path
    FROM sizes LEFT JOIN champions USING (project_name)
"""

PREVIOUS_DATASET_LOOKUP = """
    WITH paths AS (
        SELECT project_name, dataset, first(given ORDER BY src_run_dt DESC, given DESC NULLS LAST)
                   FILTER (tag = 'production') AS path
        FROM (SELECT *, unnest(['train', 'pred']) AS dataset,
                     unnest([train_bq_path, pred_bq_path]) AS given FROM classifier_registry)
        GROUP BY project_name, dataset
    ), stored AS (
        SELECT 'card_transactions/dt=' || dt AS path, txn_id AS id FROM card_transactions
        UNION ALL SELECT 'income_records/dt=' || dt, record_id FROM income_records
    )
    SELECT project_name, dataset, path, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
           n_rows = 0 AS cold_start
    FROM paths LEFT JOIN stored USING (path) GROUP BY project_name, dataset, path
"""

REGISTRY_TRAINING_UPDATE = f"""
    WITH runs AS MATERIALIZED (
        SELECT project_name, try_strptime(run_stamp, '%Y-%m-%dT%H_%M_%S') AS src_run_dt,
               project_name || '-' || run_stamp AS train_job_id, best_model = 'challenger' AS won
        FROM ({CHAMPION_CHALLENGER}) WHERE strftime(src_run_dt, '%Y-%m-%dT%H_%M_%S') = run_stamp
    ), applied AS (FROM runs ANTI JOIN classifier_registry USING (project_name, train_job_id))
    SELECT project_name, src_run_dt, train_job_id, model_path,
           if(project_name IN (SELECT project_name FROM applied WHERE won), 'archived', tag) AS tag
    FROM classifier_registry
    UNION ALL
    SELECT project_name, src_run_dt, train_job_id, 'models/' || train_job_id,
           CASE WHEN bool_or(won) OVER (turns ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                    THEN 'archived'
                WHEN won THEN 'production'
                WHEN project_name NOT IN (SELECT project_name FROM classifier_registry)
                     AND row_number() OVER turns = 1 THEN 'production'
                ELSE 'archived' END
    FROM applied WINDOW turns AS (PARTITION BY project_name ORDER BY src_run_dt)
"""


def _build_history_sql(history_column: str, latest_column: str) -> str:
    json_expr = f"try_cast({history_column} AS JSON)"
    return f"""list_sort(list_distinct(
        if(json_type({json_expr}) = 'ARRAY'
           AND list_has_all(['VARCHAR'], json_type({json_expr}, '$[*]')),
           json_extract_string({json_expr}, '$[*]'), [])
        || if(tag = 'production', [{latest_column}], []))) AS {history_column}"""


REGISTRY_PREDICTION_UPDATE = f"""
    SELECT project_name, src_run_dt, train_job_id, tag,
           pred_bq_path, {_build_history_sql("pred_bq_paths", "pred_bq_path")},
           pred_job_id, {_build_history_sql("pred_job_ids", "pred_job_id")}
    FROM (SELECT * REPLACE (
              CASE WHEN tag <> 'production' THEN pred_bq_path
                   WHEN starts_with(project_name, 'fraud') THEN 'card_transactions/dt=2022-06-18'
                   ELSE 'income_records/dt=2022-07-08' END AS pred_bq_path,
              if(tag = 'production', project_name || '-pred-2022-07-09T06_00_00', pred_job_id)
                  AS pred_job_id)
          FROM classifier_registry)
"""

SERIES_REGISTRY_UPDATE = f"""
    WITH winners AS MATERIALIZED (
        SELECT table_name AS sku, TIMESTAMP '2022-05-12 22:00:00' AS src_run_dt,
               'production' AS tag, model, best_error AS mape,
               'growth-2022-05-12T22_00_00' AS job_id
        FROM ({BEST_MODEL_PER_SERIES}) WHERE metric = 'mape'
    ), merged AS (
        SELECT *, tag AS new_tag FROM winners
        UNION ALL
        SELECT sku, src_run_dt, tag, model, mape, job_id,
               if(sku IN (SELECT sku FROM winners), 'archived', tag)
        FROM series_registry ANTI JOIN winners USING (sku, src_run_dt)
    )
    SELECT sku, src_run_dt, new_tag AS tag, model, mape, job_id FROM merged
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY src_run_dt DESC, merged.tag DESC) <= 7
"""

SERIES_REGISTRY_RETENTION = """
    SELECT sku,
           row_number() OVER (PARTITION BY sku ORDER BY src_run_dt DESC, tag DESC)::INT AS position,
           src_run_dt, tag, model, mape, wmape, job_id,
           greatest(count(*) OVER (PARTITION BY sku) - 7, 0) AS n_dropped
    FROM series_registry QUALIFY position <= 7
"""
