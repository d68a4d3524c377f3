"""Five sample projects. Copy one, or change it with ``dataclasses.replace``, to start your own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modelyard.functions.columns import binary_label
from modelyard.operators.drift import DriftPolicy
from modelyard.operators.series import SeriesLayout
from modelyard.plans.classification import ClassifierSettings
from modelyard.plans.forecasting import ForecastSettings
from modelyard.plans.recommendation import RecommenderSettings
from modelyard.sources.imports import build_date_range_query
from modelyard.sources.tables import PAYMENT_FEATURES

# Drift weights for the payment features v1 to v28, in order.
PAYMENT_WEIGHTS = (
    0,
    1,
    5,
    4,
    3,
    7,
    50,
    9,
    8,
    90,
    60,
    33,
    45,
    100,
    36,
    15,
    28,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    12,
    13,
)

FRAUD = ClassifierSettings(
    project="fraud",
    import_query=build_date_range_query("card_transactions", leave_out=["dt"]),
    id_column="txn_id",
    label="class_label",
    features=PAYMENT_FEATURES,
    categorical=(),
    drift=DriftPolicy(
        weights=dict(zip(PAYMENT_FEATURES, PAYMENT_WEIGHTS, strict=True))
    ),
)

# The income features and their drift weights.
INCOME_WEIGHTS = {
    "age": 12,
    "workclass": 10,
    "education_num": 30,
    "marital_status": 1,
    "occupation": 18,
    "relationship": 1,
    "race": 9,
    "sex": 1,
    "hours_per_week": 13,
    "native_country": 8,
}
INCOME_NUMERIC_FEATURES = ("age", "hours_per_week")
INCOME_EXCLUDED_COLUMNS = (
    "functional_weight",
    "capital_gain",
    "capital_loss",
    "education",
)


def label_income(rows: DataFrame) -> DataFrame:
    """Replace the income bracket with a binary label that is 1 for the upper bracket."""
    return rows.withColumn("label", binary_label("income_bracket", ">50K")).drop(
        "income_bracket"
    )


INCOME = ClassifierSettings(
    project="income",
    import_query=build_date_range_query(
        "income_records", leave_out=INCOME_EXCLUDED_COLUMNS
    ),
    preprocess=label_income,
    id_column="record_id",
    label="label",
    features=tuple(INCOME_WEIGHTS),
    categorical=tuple(
        name for name in INCOME_WEIGHTS if name not in INCOME_NUMERIC_FEATURES
    ),
    drift=DriftPolicy(weights=INCOME_WEIGHTS, category_threshold=50),
)

# Fully qualified name of a monitored warehouse table; null if any part is null.
TABLE_NAME_SQL = "concat(project_id, '.', dataset_id, '.', table_id)"

GROWTH = ForecastSettings(
    project="growth",
    import_query=f"""
        SELECT {TABLE_NAME_SQL} AS table_name,
               snapshot_date, double(row_count) AS row_count, loaded_at
        FROM {{table_snapshots}}
        WHERE snapshot_date >= date(:start) AND snapshot_date <= date(:end)
          AND project_id IS NOT NULL AND dataset_id IS NOT NULL AND table_id IS NOT NULL
    """,
    precedence=("loaded_at",),
)

DEMAND = ForecastSettings(
    project="demand",
    import_query="""
        SELECT l_suppkey, trunc(l_shipdate, 'month') AS month, sum(double(l_quantity)) AS quantity
        FROM {lineitem}
        WHERE date(l_shipdate) >= trunc(:start, 'month') AND date(l_shipdate) <= date(:end)
          AND l_suppkey IS NOT NULL AND abs(l_quantity) < double('inf')
        GROUP BY ALL
    """,
    layout=SeriesLayout("l_suppkey", "month", "quantity", step="month"),
    gap_value=0.0,
    history_months=81,
    horizon=6,
    models={"multiplicative": {"season": 12}, "seasonal_arima": {"season": 12}},
    metric="wmape",
)

MOVIES = RecommenderSettings(
    project="movies",
    import_queries={
        "history": """
            SELECT user_id, movie_id, movie_title, user_rating, rated_at FROM {movie_ratings}
            WHERE rating_date >= date(:start) AND rating_date <= date(:end)
        """,
        "users": """
            SELECT DISTINCT user_id FROM {movie_ratings}
            WHERE rating_date >= date(:start) AND rating_date <= date(:end) AND user_id IS NOT NULL
        """,
        "catalog": "SELECT movie_title FROM {movie_catalog}",
    },
    user="user_id",
    item="movie_title",
    rating="user_rating",
    scaled=("rated_at",),
)
