"""DuckDB SQL fragments for shared query inputs."""

PAYMENT_FEATURES = ", ".join(f"v{i}" for i in range(1, 29))
INCOME_CATEGORIES = "workclass, education_num, marital_status, occupation, relationship, race, sex, native_country"
INCOME_FEATURES = f"age, hours_per_week, {INCOME_CATEGORIES}"

PAYMENT_DAYS = tuple(f"2022-06-{day}" for day in range(13, 19))
INCOME_DAYS = tuple(f"2022-07-0{day}" for day in range(4, 9))

INCOME_LABEL = (
    r"regexp_full_match(income_bracket, '[\s\v\x85\pZ]*>50K[\s\v\x85\pZ]*')::INT"
)
TABLE_NAME = "project_id || '.' || dataset_id || '.' || table_id"
# Detect NaN by casting to string: DuckDB's isnan() misses it in some Parquet columns.
MISSING_PAYMENT_CELLS = "(class_label IS NULL)::INT" + "".join(
    f" + coalesce(v{i}::VARCHAR LIKE '%nan', true)::INT" for i in range(1, 29)
)


def cells(table: str, id_columns: str, value_columns: str, data_type: str) -> str:
    """Build a query that unpivots columns into (``feature``, ``value``) rows, keeping nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS feature, {name}::{data_type} AS value FROM {table}"
        for name in value_columns.split(", ")
    )


def filled_series_ctes(name: str, condition: str = "true", step: str = "day") -> str:
    """Build CTEs that gap-fill the snapshots matching ``condition``; the final CTE is ``name``."""
    return f"""
    {name}_days AS (
        SELECT {TABLE_NAME} AS table_name, row_count::DOUBLE AS v,
               date_trunc('{step}', snapshot_date)::DATE AS day
        FROM table_snapshots
        WHERE snapshot_date BETWEEN DATE '2021-05-12' AND DATE '2022-05-12'
          AND table_name IS NOT NULL AND row_count IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY table_name, day
            ORDER BY snapshot_date DESC, loaded_at DESC, row_count DESC) = 1
    ), {name}_calendar AS (
        SELECT table_name,
               unnest(generate_series(first_day, DATE '2022-05-12', INTERVAL 1 {step}))::DATE AS day
        FROM (SELECT table_name, min(day) AS first_day FROM {name}_days GROUP BY 1)
    ), {name} AS (
        SELECT c.table_name, c.day AS snapshot_date,
               coalesce(a.v + (b.v - a.v) * (c.day - a.day) / (b.day - a.day), a.v) AS row_count,
               c.day = a.day AS observed
        FROM {name}_calendar c
        ASOF JOIN {name}_days a ON c.table_name = a.table_name AND c.day >= a.day
        ASOF LEFT JOIN {name}_days b ON c.table_name = b.table_name AND c.day < b.day
    )"""
