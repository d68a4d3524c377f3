"""DuckDB reference SQL for the ``forecasting`` queries that do not train a forecasting model."""

from modelyard.queries.inputs_sql import filled_series_ctes

_FILLED_CTES = filled_series_ctes("filled")

_SPLIT_CTES = f"""{_FILLED_CTES}, split AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY snapshot_date)
              <= floor(0.8 * count(*) OVER (PARTITION BY table_name)) AS training
    FROM filled)"""

_FORECASTS_CTE = (
    "forecasts AS (SELECT DISTINCT * FROM series_forecasts WHERE isfinite(forecast))"
)

SERIES_GAP_FILL = f"WITH {_FILLED_CTES} SELECT * FROM filled"

SERIES_WEEKLY_GAP_FILL = (
    f"WITH {filled_series_ctes('weeks', step='week')} SELECT * FROM weeks"
)

SERIES_CALENDAR_FILL = f"""
    WITH {_FILLED_CTES}, dates AS (
        SELECT 'business_day' AS freq, * FROM filled_calendar WHERE isodow(day) <= 5
        UNION ALL
        SELECT 'quarter_end', * FROM filled_calendar WHERE quarter(day) != quarter(day + 1)
    ), kept AS (SELECT * FROM dates JOIN filled_days USING (table_name, day))
    SELECT c.freq, c.table_name, c.day AS snapshot_date,
           coalesce(a.v + (b.v - a.v) * (c.day - a.day) / (b.day - a.day), a.v, b.v) AS row_count,
           coalesce(c.day = a.day, false) AS observed
    FROM dates c
    ASOF LEFT JOIN kept a ON c.freq = a.freq AND c.table_name = a.table_name AND c.day >= a.day
    ASOF LEFT JOIN kept b ON c.freq = b.freq AND c.table_name = b.table_name AND c.day < b.day
"""

SERIES_SPLIT = f"""
    WITH {_SPLIT_CTES}
    SELECT table_name, (count(*) FILTER (training))::INT AS n_train,
           (count(*) FILTER (NOT training))::INT AS n_val,
           max(snapshot_date) FILTER (training) AS split_date,
           avg(row_count) FILTER (training) AS train_mean,
           avg(row_count) FILTER (NOT training) AS val_mean
    FROM split GROUP BY table_name
"""

SERIES_MINMAX_SCALE = f"""
    WITH {_FILLED_CTES}
    SELECT table_name, snapshot_date, min(row_count) OVER s AS lo, max(row_count) OVER s AS hi,
           if(lo = hi, 0, (row_count - lo) / (hi - lo)) AS scaled, row_count AS restored
    FROM filled WINDOW s AS (PARTITION BY table_name)
"""

SERIES_LINEAR_TREND = f"""
    WITH {_FILLED_CTES}
    SELECT table_name, count(*)::INT AS n_days,
           if(min(row_count) = max(row_count), 0, covar_pop(row_count, x) / var_pop(x)) AS slope,
           avg(row_count) - slope * avg(x) AS level, level + 180 * slope AS projected
    FROM (SELECT *, snapshot_date - DATE '2022-05-12' AS x FROM filled) GROUP BY table_name
"""

VALIDATION_TABLE = f"""
    WITH {_SPLIT_CTES}, {_FORECASTS_CTE}
    SELECT table_name, snapshot_date, row_count AS actual,
           max(forecast) FILTER (model = 'basis_net') AS basis_net,
           max(forecast) FILTER (model = 'blend') AS blend,
           max(forecast) FILTER (model = 'hier_net') AS hier_net,
           max(forecast) FILTER (model = 'hold') AS hold
    FROM split LEFT JOIN forecasts USING (table_name, snapshot_date) WHERE NOT training GROUP BY ALL
"""

ACCURACY_BOARD = f"""
    WITH {_FILLED_CTES}, {_FORECASTS_CTE}
    SELECT table_name, model, count(*) AS n_points,
           if(bool_or(a = 0), NULL, round(100 * avg(abs(a - f) / abs(a)), 2)) AS mape,
           if(bool_or(f = 0), NULL, round(100 * avg(abs(a - f) / abs(f)), 2)) AS mape_on_forecast,
           round(100 * sum(abs(a) * abs(a - f)) / nullif(sum(a * a), 0), 2) AS wmape,
           round(100 * sum(abs(a - f)) / nullif(sum(abs(a)), 0), 2) AS wmape_plain
    FROM (SELECT table_name, model, row_count AS a, forecast AS f
          FROM filled JOIN forecasts USING (table_name, snapshot_date))
    GROUP BY table_name, model
"""

BEST_MODEL_PER_SERIES = f"""
    SELECT table_name, metric, model, best_error,
           (count(*) OVER (PARTITION BY table_name, metric, best_error))::INT AS n_tied
    FROM (SELECT table_name, model, unnest(['mape', 'wmape']) AS metric,
                 unnest([mape, wmape]) AS best_error FROM ({ACCURACY_BOARD}))
    QUALIFY row_number() OVER (
        PARTITION BY table_name, metric ORDER BY best_error NULLS LAST, model) = 1
"""
