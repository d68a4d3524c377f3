"""DuckDB reference SQL that computes the final output of the ``streams`` queries in one batch."""

from modelyard.queries.inputs_sql import (
    INCOME_CATEGORIES,
    MISSING_PAYMENT_CELLS,
    TABLE_NAME,
    cells,
)
from modelyard.queries.monitoring_sql import (
    HELLINGER_CTES,
    PAYMENT_CELLS_CTE,
    comparison_sides_ctes,
)
from modelyard.queries.recommendation_sql import TOP_CANDIDATES_WIDE

STREAM_QUALITY_COUNTS = f"""
    SELECT coalesce(dt, '') AS dt, count(*) AS n_rows, sum(missing)::BIGINT AS n_missing,
           count(*) FILTER (missing > 0) AS n_bad_rows, n_missing = 0 AS passed
    FROM (SELECT dt, {MISSING_PAYMENT_CELLS} AS missing FROM card_transactions) GROUP BY 1
"""

STREAM_CATEGORICAL_DRIFT = f"""
    WITH checks AS (
        SELECT DISTINCT dt AS check_id, dt AS p_day, '2022-07-04' AS q_day
        FROM income_records WHERE dt <> '2022-07-04'
    ), cells AS ({cells("income_records", "dt", INCOME_CATEGORIES, "VARCHAR")}),
    {comparison_sides_ctes(INCOME_CATEGORIES)}, {HELLINGER_CTES}
    SELECT check_id AS dt, feature, coalesce(n, 0)::BIGINT AS n_values, hellinger AS drift,
           coalesce(drift >= 0.5, false) AS alert
    FROM grid LEFT JOIN hellinger USING (check_id, feature)
    LEFT JOIN (SELECT check_id, feature, sum(p) AS n FROM counts GROUP BY ALL)
        USING (check_id, feature)
"""

STREAM_DRIFT_HISTOGRAM = f"""
    WITH {PAYMENT_CELLS_CTE}, bounds AS (
        SELECT feature, list(value ORDER BY value)[floor(0.03 * count(*))::INT + 1] AS lo,
               list(value ORDER BY value)[floor(0.97 * count(*))::INT + 1] AS hi
        FROM (SELECT DISTINCT feature, value FROM cells WHERE dt = '2022-06-13') GROUP BY feature
    )
    SELECT dt, feature,
           CASE WHEN value < lo THEN 0 WHEN value > hi THEN 101
                ELSE least(floor((value - lo) * 100 / (hi - lo)) + 1, 100) END::INT AS bin,
           count(*) AS n_values
    FROM cells JOIN bounds USING (feature) WHERE dt IS NOT NULL AND lo < hi GROUP BY ALL
"""

STREAM_SERIES_UPSERT = f"""
    SELECT {TABLE_NAME} AS table_name, snapshot_date, row_count, loaded_at FROM table_snapshots
    WHERE table_name IS NOT NULL AND snapshot_date IS NOT NULL AND row_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, snapshot_date ORDER BY loaded_at DESC, row_count DESC) = 1
"""

STREAM_USER_CANDIDATES = TOP_CANDIDATES_WIDE
