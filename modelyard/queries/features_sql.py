"""DuckDB reference SQL for the ``features`` queries that do not use random sampling."""

from modelyard.queries.inputs_sql import (
    INCOME_CATEGORIES,
    INCOME_DAYS,
    INCOME_LABEL,
    cells,
)

_DISTINCT_CATEGORIES_CTE = f"""seen AS (
    SELECT dt, feature, coalesce(value, 'None') AS category
    FROM ({cells("income_records", "dt", INCOME_CATEGORIES, "VARCHAR")}))"""

CATEGORY_CODES_EXTEND = f"""
    WITH {_DISTINCT_CATEGORIES_CTE}
    SELECT feature, category, code, false AS is_new FROM category_codes
    UNION ALL
    SELECT feature, category,
           (coalesce((SELECT max(code) FROM category_codes c WHERE c.feature = unseen.feature), -1)
            + row_number() OVER (PARTITION BY feature ORDER BY category))::INT, true
    FROM (SELECT feature, category FROM seen
          EXCEPT SELECT feature, category FROM category_codes) unseen
"""

_CODE_LOOKUPS = ", ".join(
    f"""(SELECT code FROM mapping WHERE feature = '{name}'
         AND category = coalesce(r.{name}::VARCHAR, 'None')) AS {name}"""
    for name in INCOME_CATEGORIES.split(", ")
)
CATEGORY_ENCODE = f"""
    WITH mapping AS MATERIALIZED ({CATEGORY_CODES_EXTEND})
    SELECT record_id, age, hours_per_week, {_CODE_LOOKUPS} FROM income_records r
"""

CATEGORY_CODES_BACKFILL = f"""
    WITH {_DISTINCT_CATEGORIES_CTE}
    SELECT feature, category,
           row_number() OVER (PARTITION BY feature ORDER BY min(dt), category)::INT - 1 AS code,
           min(dt) AS first_dt
    FROM seen WHERE dt IN {INCOME_DAYS} GROUP BY feature, category
"""

CLASS_DISTRIBUTION = f"""
    SELECT dt, label, n_rows, n_rows / sum(n_rows) OVER day AS share,
           max(n_rows) OVER day - n_rows AS rows_to_add,
           n_rows - min(n_rows) OVER day AS rows_to_drop
    FROM (SELECT dt, {INCOME_LABEL} AS label, count(*) AS n_rows FROM income_records
          WHERE dt IN {INCOME_DAYS} AND income_bracket IS NOT NULL GROUP BY ALL)
    WINDOW day AS (PARTITION BY dt)
"""

STANDARD_SCALE = """
    SELECT rating_id, rated_at, (rated_at - avg(rated_at) OVER ())
               / coalesce(nullif(stddev_pop(rated_at) OVER (), 0), 1) AS scaled
    FROM movie_ratings
"""
