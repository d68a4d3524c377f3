"""DuckDB reference SQL for the ``datasets`` queries."""

from modelyard.queries.inputs_sql import (
    INCOME_DAYS,
    INCOME_LABEL,
    PAYMENT_FEATURES,
    TABLE_NAME,
)

DATED_IMPORT = f"""
    SELECT if(dt = '2022-06-17', 'train', 'pred') AS dataset, txn_id, {PAYMENT_FEATURES},
           class_label
    FROM card_transactions WHERE dt IN ('2022-06-17', '2022-06-18')
"""

INCOME_IMPORT = f"""
    SELECT * EXCLUDE (functional_weight, capital_gain, capital_loss, education, income_bracket),
           {INCOME_LABEL} AS label
    FROM income_records WHERE dt IN {INCOME_DAYS}
"""

SERIES_IMPORT = f"""
    SELECT {TABLE_NAME} AS table_name, snapshot_date, row_count::DOUBLE AS row_count
    FROM table_snapshots
    WHERE snapshot_date BETWEEN DATE '2021-05-12' AND DATE '2022-05-12' AND table_name IS NOT NULL
"""

SERIES_INVENTORY = f"""
    SELECT table_name, count(*) AS n_rows, count(DISTINCT snapshot_date) AS n_days,
           min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           count(*) OVER () AS total_series
    FROM ({SERIES_IMPORT})
    WHERE NOT regexp_full_match(right(table_name, 8), '[0-9]{{8}}')
    GROUP BY table_name
"""

RATINGS_IMPORT = """
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT r.movie_title) AS n_titles,
           count(*) - count(c.movie_title) AS n_unlisted
    FROM movie_ratings r
    LEFT JOIN (SELECT DISTINCT movie_title FROM movie_catalog) c ON r.movie_title = c.movie_title
    WHERE rating_date BETWEEN DATE '2022-06-22' AND DATE '2022-06-28' AND user_id IS NOT NULL
    GROUP BY user_id
"""

DATAMODEL_BUILD = """
    SELECT DISTINCT rating_id, user_id, r.movie_id,
           coalesce(c.movie_title, r.movie_title) AS movie_title, user_rating, rated_at, rating_date
    FROM movie_ratings r LEFT JOIN movie_catalog c ON r.movie_id = c.movie_id
"""

SNAPSHOT_PUBLISH = f"""
    WITH published AS (
        SELECT 'prod_train_income_' || (day::DATE + 1) || 'T02_00_00' AS published_name, day
        FROM (SELECT unnest({list(INCOME_DAYS)}) AS day)
        UNION ALL SELECT 'prod_train_income', '{INCOME_DAYS[-1]}'
    )
    SELECT published_name, max(dt) AS dt, count(dt) AS n_rows,
           count(DISTINCT record_id) AS n_records
    FROM published LEFT JOIN income_records ON dt = day GROUP BY published_name
"""

PREDICTION_EXPORT = """
    SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM (
        SELECT table_name, model, count(DISTINCT snapshot_date) AS n_rows,
               min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
               min(forecast) AS min_forecast, max(forecast) AS max_forecast
        FROM series_forecasts WHERE isfinite(forecast) GROUP BY table_name, model)
"""
