"""Drift-triggered training of a binary classifier, and batch scoring with the production model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.dates import Period, day_before, same_day
from modelyard.operators.boosting import BoostedClassifier, BoostingParams
from modelyard.operators.comparison import compare
from modelyard.operators.drift import (
    DriftPolicy,
    drift_report,
    build_report_details,
    retrain_decision,
)
from modelyard.operators.encoding import MAPPING_SCHEMA, encode, extend_mapping
from modelyard.operators.explanations import attribute_scores, gain_importance
from modelyard.operators.metrics import (
    CHALLENGER,
    METRICS,
    ROLES,
    approx_roc_curve,
    evaluate_challenger,
    unpivot_scores_by_role,
)
from modelyard.operators.neighbours import SearchParams
from modelyard.operators.oversampling import Oversampler
from modelyard.operators.profile import categorical_features
from modelyard.operators.quality import missing_by_feature
from modelyard.operators.registry import CLASSIFIER_SCHEMA, record_prediction
from modelyard.operators.sampling import (
    TRAIN,
    VALIDATION,
    select_split,
    undersample,
    assign_split,
)
from modelyard.plans.runs import ChampionChallengerRun, JobSettings, Result
from modelyard.runtime import run_concurrently, create_literal_df
from modelyard.sources.store import Store, Table

BALANCING_STRATEGIES = (None, "over_sampling", "under_sampling")

OUTCOME_SCHEMA = (
    "run_date date, n_rows bigint, n_positive bigint, cold_start boolean, retrained boolean, "
    + "".join(f"{role}_{metric} double, " for role in ROLES for metric in METRICS)
    + "best_model string, tag string"
)

_log = logging.getLogger(__name__)


class NoProductionModel(LookupError):
    """Raised when scoring a project that has no production model in its registry."""


@dataclass(frozen=True, kw_only=True)
class ClassifierSettings(JobSettings):
    """Settings for a classification project.

    After ``preprocess`` the data must have ``id_column``, the ``features`` and, for training, a
    ``label`` of 0 or 1. The ``categorical`` features are encoded; if None, the project's first run
    infers them using the drift policy's category threshold. With ``diagnostics`` a run also writes
    tables for charting: histograms, category shares, quadrants, ROC curves and Shapley values.
    """

    import_query: str
    id_column: str
    label: str
    features: Sequence[str]
    categorical: Sequence[str] | None = None
    balance: str | None = "over_sampling"
    neighbour_search: SearchParams = SearchParams()
    seed: int = 0
    drift: DriftPolicy = DriftPolicy()
    boosting: BoostingParams = BoostingParams()
    diagnostics: bool = False
    training_period: Callable[[date], Period] = day_before
    prediction_period: Callable[[date], Period] = same_day

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.balance not in BALANCING_STRATEGIES:
            raise ValueError(
                f"balance must be one of {BALANCING_STRATEGIES}, not {self.balance!r}"
            )
        if not self.features or {self.id_column, self.label} & set(self.features):
            raise ValueError(
                "features must not be empty, nor include the id or the label"
            )
        if set(self.categorical or ()) - set(self.features):
            raise ValueError("categorical must name only features")

    def mapping_table(self, store: Store) -> Table:
        """Return the category mapping table shared by training and prediction runs."""
        return store.table(self.table_name("category_codes"))


class _ClassifierRun(ChampionChallengerRun):
    """Base class with the steps that must be consistent between training and prediction."""

    registry_schema = CLASSIFIER_SCHEMA
    settings: ClassifierSettings

    def _import(self, period_fn: Callable[[date], Period]) -> None:
        self.import_datasets(
            {"import": self.settings.import_query}, period_fn(self.run_date)
        )

    def _prepared(self) -> tuple[DataFrame, list[str]]:
        """Preprocess and encode the imported data; return it with the encoded feature names."""
        df = self.settings.preprocess(self.output("import").read())
        categorical = self._categorical(df)
        if categorical:
            update_fn = partial(extend_mapping, rows=df, features=categorical)
            mapping = self.settings.mapping_table(self.store).update(
                update_fn, MAPPING_SCHEMA
            )
            df = encode(df, mapping, categorical)
        return df, categorical

    def _categorical(self, rows: DataFrame) -> list[str]:
        """Return the configured or inferred categorical feature names.

        They are inferred only once, because the champion relies on feature types staying the same.
        """
        settings = self.settings
        if settings.categorical is not None:
            return list(settings.categorical)
        table = self.store.table(settings.table_name("categorical_features"))
        if not table.exists():
            names = categorical_features(
                rows, settings.features, settings.drift.category_threshold
            )
            table.replace(create_literal_df(self.spark, zip(names), "feature string"))
        return sorted(row["feature"] for row in table.read().collect())

    def _check(
        self,
        current_df: DataFrame,
        previous_path: str | None,
        categorical: Sequence[str],
        extra_cols: Sequence[str] = (),
        **flags: bool,
    ) -> Result:
        """Write the per-feature quality and drift report, then write and return the decision.

        ``extra_cols`` are checked like features, and ``flags`` are added to the retrain decision.
        """
        policy = self.settings.drift

        def select_features(rows: DataFrame) -> DataFrame:
            names = [
                name
                for name in (*self.settings.features, *extra_cols)
                if name in rows.columns
            ]
            return rows.select(
                *(F.col(n).cast("string") if n in categorical else n for n in names)
            )

        previous_df = self.read_or_like(previous_path, current_df)
        comparison = compare(select_features(current_df), select_features(previous_df))
        report = drift_report(comparison, policy).join(
            missing_by_feature(comparison), "feature"
        )
        feature_type = F.when(
            ~F.col("feature").isin(comparison.absent), F.col("feature_type")
        )
        report = self.output("drift_report").replace(
            report.withColumn("feature_type", feature_type)
        )
        if self.settings.diagnostics:
            for name, detail_df in build_report_details(comparison, report).items():
                self.output(name).replace(detail_df)
        decision = retrain_decision(report, [], policy)
        decision = decision.select(
            "*", *(F.lit(value).alias(name) for name, value in flags.items())
        )
        return self.output("verdict").replace(decision).first().asDict()


class TrainingRun(_ClassifierRun):
    """Import, preprocess, split and check for drift; then snapshot, train and register."""

    _challenger: BoostedClassifier | None = None

    def execute(self) -> DataFrame:
        """Run or resume the job. Returns one row of ``OUTCOME_SCHEMA``."""
        self.step("import", lambda: self._import(self.settings.training_period))
        results = self.step("preprocess", self._preprocess)
        self.step("split", lambda: self._split(results["categorical"]))
        results |= self.step("drift", lambda: self._gate(results["categorical"]))
        if results["retrained"]:
            paths = self.step("snapshot", self._snapshot) | self.step(
                "train", self._train
            )
            results |= self.step("register", lambda: self._register(paths))
            if self.settings.diagnostics:
                self.step("explain", lambda: self._explain(paths["model_path"]))
        return self.outcome(results, OUTCOME_SCHEMA)

    def _side(self, split_name: str) -> DataFrame:
        return select_split(self.output("split").read(), split_name)

    def _preprocess(self) -> Result:
        label = F.col(self.settings.label)
        df, categorical = self._prepared()
        columns = self.settings.id_column, *self.settings.features, label
        labelled_df = self.output("preprocess").replace(
            df.filter(label.isin(0, 1)).select(*columns)
        )
        n_rows, n_positive = labelled_df.agg(
            F.count("*"), F.count_if(label == 1)
        ).first()
        return {"n_rows": n_rows, "n_positive": n_positive, "categorical": categorical}

    def _split(self, categorical: Sequence[str]) -> None:
        """Split the data into training and validation sets.

        Only the training set is balanced, so synthetic rows cannot inflate validation metrics.
        """
        settings = self.settings
        id_column = settings.id_column
        label = settings.label
        seed = settings.seed
        df = self.output("preprocess").read()
        split_df = assign_split(df, [id_column], settings.train_size, seed)
        train_df = select_split(split_df, TRAIN)
        if settings.balance == "over_sampling":
            numeric = [name for name in settings.features if name not in categorical]
            search = settings.neighbour_search
            sampler = Oversampler(
                id_column, label, numeric, categorical, seed=seed, search=search
            )
            train_df = sampler.balance(train_df)
        elif settings.balance == "under_sampling":
            train_df = undersample(train_df, id_column, label, seed)
        train_df = train_df.select(*df.columns, F.lit(TRAIN).alias("side"))
        combined_df = train_df.unionByName(split_df.filter(F.col("side") == VALIDATION))
        self.output("split").replace(combined_df, folders_by=["side"])

    def _gate(self, categorical: Sequence[str]) -> Result:
        champion = self.champion()
        previous_path = champion["train_bq_path"] if champion else None
        decision = self._check(self._side(TRAIN), previous_path, categorical)
        return {"cold_start": champion is None, "retrained": decision["retrain"]}

    def _snapshot(self) -> Result:
        return {"train_bq_path": self.publish("train", self._side(TRAIN))}

    def _train(self) -> Result:
        settings = self.settings
        split_df = self.output("split").read()
        path = self.new_model_path()
        self._challenger = model = BoostedClassifier.fit(
            split_df,
            settings.features,
            settings.label,
            settings.boosting,
            settings.seed,
        )
        run_concurrently(
            self.spark,
            lambda: model.save(self.spark, path),
            lambda: self.output("feature_importance").replace(
                gain_importance(self.spark, model)
            ),
        )
        return {"model_path": path}

    def _register(self, paths: Result) -> Result:
        """Evaluate the challenger against the champion and register it.

        Evaluation is part of this step so that a resumed run compares against the current champion.
        """
        evaluation_table = self.output("contest")
        if not self.own_entry():
            scores = self._validation_scores(paths["model_path"])
            result = evaluation_table.replace(
                evaluate_challenger(scores, [], self.settings.label)
            ).first()
            self.register(result["best_model"] == CHALLENGER, **paths)
        return evaluation_table.read().first().asDict() | {
            "tag": self.own_entry()["tag"]
        }

    def _validation_scores(self, model_path: str) -> DataFrame:
        challenger = self._challenger or BoostedClassifier.load(self.spark, model_path)
        scored_df = challenger.score(self._side(VALIDATION), "challenger_score")
        if champion_entry := self.champion():
            champion = BoostedClassifier.load(self.spark, champion_entry["model_path"])
            scored_df = champion.score(scored_df, "champion_score")
        else:
            scored_df = scored_df.withColumn(
                "champion_score", F.lit(None).cast("double")
            )
        columns = (
            self.settings.id_column,
            self.settings.label,
            "challenger_score",
            "champion_score",
        )
        return self.output("validation_scores").replace(scored_df.select(*columns))

    def _explain(self, model_path: str) -> None:
        scores = unpivot_scores_by_role(
            self.output("validation_scores").read(), [], self.settings.label
        )
        self.output("roc_curves").replace(approx_roc_curve(scores, ["role"]))
        validation_df = self._side(VALIDATION).distinct()
        attributions = attribute_scores(
            validation_df, self.settings.id_column, model_path
        )
        self.output("attributions").replace(attributions)


class PredictionRun(_ClassifierRun):
    """Import, preprocess, report drift, score, record the run and export. Drift is non-blocking."""

    job_prefix = "pred-"

    def execute(self) -> DataFrame:
        """Run or resume the job. Returns the published rows with their ``pred_score``."""
        champion = self.champion()
        if champion is None:
            raise NoProductionModel(
                f"{self.settings.project} has no production model; train first"
            )
        self.step("import", lambda: self._import(self.settings.prediction_period))
        categorical = self.step("preprocess", self._preprocess)["categorical"]
        df = self.output("preprocess").read()
        model = BoostedClassifier.load(self.spark, champion["model_path"])
        self.step(
            "drift",
            lambda: self._report(df, champion["pred_bq_path"], categorical, model),
        )
        path = self.step("score", lambda: self._score(df, model))["path"]
        self.step("register", lambda: self._record(path))
        predictions = Table(self.spark, path).read()
        self.step("export", lambda: self.export(predictions))
        return predictions

    def _preprocess(self) -> Result:
        df, categorical = self._prepared()
        self.output("preprocess").replace(df)
        return {"categorical": categorical}

    def _report(
        self,
        rows: DataFrame,
        previous_path: str | None,
        categorical: Sequence[str],
        model: BoostedClassifier,
    ) -> Result:
        """Check for drift against the last predictions. The result includes ``model_trained``."""
        if not model.trained:
            _log.warning(
                "%s: the production model had no rows to learn from", self.job_id
            )
        extra_cols = self.settings.label, "pred_score"
        return self._check(
            rows, previous_path, categorical, extra_cols, model_trained=model.trained
        )

    def _score(self, rows: DataFrame, model: BoostedClassifier) -> Result:
        return {"path": self.publish("prediction", model.score(rows))}

    def _record(self, path: str) -> None:
        update_fn = partial(
            record_prediction, path=F.lit(path), job_id=F.lit(self.job_id)
        )
        self.registry.update(update_fn, self.registry_schema)
