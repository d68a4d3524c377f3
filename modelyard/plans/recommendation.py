"""Item recommendation: on user or catalog drift, retrain and publish the top N items per user."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from modelyard.functions.columns import is_finite
from modelyard.functions.dates import Period, same_day
from modelyard.operators import factorization
from modelyard.operators.als import FactorParams
from modelyard.operators.drift import combined_drift_gate
from modelyard.operators.embeddings import Embeddings
from modelyard.operators.factorization import fit_rating_model, fit_retrieval
from modelyard.operators.metrics import CHALLENGER, ROLES
from modelyard.operators.ranking import rerank, root_mean_squared_error
from modelyard.operators.registry import RECOMMENDER_SCHEMA
from modelyard.operators.retrieval import evaluate_retrieval, top_candidates
from modelyard.operators.sampling import TRAIN, VALIDATION, select_split, assign_split
from modelyard.operators.scaling import standard_scale
from modelyard.plans.runs import ChampionChallengerRun, JobSettings, Result
from modelyard.runtime import run_concurrently
from modelyard.sources.store import Table

DATASETS = ("history", "users", "catalog")

METRICS_SCHEMA = (
    "challenger_hits array<double>, champion_hits array<double>, rmse double"
)
OUTCOME_SCHEMA = (
    "run_date date, n_users bigint, user_drift double, catalog_drift double, retrained boolean, "
    f"{METRICS_SCHEMA}, best_model string, tag string"
)


@dataclass(frozen=True, kw_only=True)
class RecommenderSettings(JobSettings):
    """Settings for a recommendation project.

    ``import_queries`` has a query for each of the ``DATASETS``: the rating history, the distinct
    users to recommend to, and the catalog. User and item IDs are strings. The ``scaled`` columns of
    the history are standard-scaled.
    """

    import_queries: Mapping[str, str]
    user: str
    item: str
    rating: str
    scaled: Sequence[str] = ()
    seed: int = 42
    dimension: int = 32
    top_n: int = 5
    drift_limit: float = 0.1
    retrieval: FactorParams = factorization.RETRIEVAL_PARAMS
    ranking: FactorParams = factorization.RATING_PARAMS
    period: Callable[[date], Period] = same_day

    def __post_init__(self) -> None:
        super().__post_init__()
        if set(self.import_queries) != set(DATASETS):
            raise ValueError(f"import_queries must have exactly the keys {DATASETS}")
        if self.dimension < 3 or self.top_n < 1:
            raise ValueError("dimension must be at least 3, and top_n at least 1")
        if not 0 <= self.drift_limit <= 1:
            raise ValueError(f"drift_limit must lie in [0, 1], not {self.drift_limit}")


class RecommenderRun(ChampionChallengerRun):
    """Import and check for drift; then split, snapshot, train, evaluate, recommend and register."""

    registry_schema = RECOMMENDER_SCHEMA
    settings: RecommenderSettings

    def execute(self) -> DataFrame:
        """Run or resume the job. Returns one row of ``OUTCOME_SCHEMA``.

        The ranked recommendations are published as the project's ``prediction`` table.
        """
        self.step("import", self._import)
        results = self.step("drift", self._gate)
        if results["retrained"]:
            self.step("split", self._split)
            paths = self.step("snapshot", self._snapshot) | self.step(
                "train", self._train
            )
            results |= self.step("judge", lambda: self._judge(paths))
            recommendations = self.step(
                "recommend", lambda: self._recommend(results["winner_path"], paths)
            )
            results |= self.step("register", lambda: self._register(results, paths))
            self.step(
                "export",
                lambda: self.export(Table(self.spark, recommendations["path"]).read()),
            )
        return self.outcome(results, OUTCOME_SCHEMA)

    def _read(self, name: str) -> DataFrame:
        return self.output(name).read()

    def _import(self) -> None:
        self.import_datasets(
            self.settings.import_queries, self.settings.period(self.run_date)
        )

    def _gate(self) -> Result:
        settings = self.settings
        champion = self.champion()
        users = self._read("users").select(settings.user).dropna()
        current_ids = {
            "user": users,
            "catalog": self._read("catalog").select(settings.item),
        }
        checks = {}
        for name, ids in current_ids.items():
            previous_df = self.read_or_like(
                champion[f"{name}_bq_path"] if champion else None, ids
            )
            checks[name] = ids, previous_df.select(*ids.columns)
        decision_df = combined_drift_gate(checks, settings.drift_limit)
        decision = self.output("verdict").replace(decision_df).first()
        return decision.asDict() | {
            "n_users": users.count(),
            "retrained": decision["retrain"],
        }

    def _split(self) -> None:
        """Split the rating history into training and validation sets, then scale it.

        The split comes first because floating-point rounding in the scaling can vary between runs.
        """
        settings = self.settings
        history = settings.preprocess(self._read("history"))
        split_df = assign_split(
            history, history.columns, settings.train_size, settings.seed
        )
        self.output("split").replace(standard_scale(split_df, settings.scaled))

    def _snapshot(self) -> Result:
        datasets = {
            "user": self._read("users"),
            "catalog": self._read("catalog"),
            "train": select_split(self._read("split"), TRAIN),
        }
        paths = run_concurrently(
            self.spark, *(partial(self.publish, *d) for d in datasets.items())
        )
        return {f"{kind}_bq_path": path for kind, path in zip(datasets, paths)}

    def _train(self) -> Result:
        settings = self.settings
        ratings = select_split(self._read("split"), TRAIN)
        catalog = self._read("catalog")
        id_cols = (settings.user, settings.item)
        dimension = settings.dimension
        seed = settings.seed
        retrieval_path = self.new_model_path()
        ranking_path = self.new_model_path()

        def train_retrieval() -> None:
            model = fit_retrieval(
                ratings, catalog, *id_cols, dimension, seed, settings.retrieval
            )
            model.save(retrieval_path)

        def train_ranking() -> None:
            columns = *id_cols, settings.rating
            model = fit_rating_model(
                ratings, *columns, dimension, seed, settings.ranking
            )
            model.save(ranking_path)

        run_concurrently(self.spark, train_retrieval, train_ranking)
        return {
            "retrieval_model_path": retrieval_path,
            "ranking_model_path": ranking_path,
        }

    def _judge(self, paths: Result) -> Result:
        """Evaluate both retrieval models and the ranking model on the validation set."""
        rating = self.settings.rating
        champion_entry = self.champion()
        id_cols = [self.settings.user, self.settings.item]
        validation_df = select_split(self._read("split"), VALIDATION).dropna(
            subset=id_cols
        )

        def compute_hit_rates() -> Result:
            challenger = Embeddings.load(self.spark, paths["retrieval_model_path"])
            champion = champion_entry and Embeddings.load(
                self.spark, champion_entry["retrieval_model_path"]
            )
            result = evaluate_retrieval(
                challenger, champion, validation_df, self._read("catalog")
            ).first()
            n_ratings = max(result["n_ratings"], 1)
            hit_rates = {
                f"{r}_hits": [n / n_ratings for n in result[f"{r}_hits"]] for r in ROLES
            }
            return hit_rates | {"best_model": result["best_model"]}

        def compute_rmse() -> Result:
            model = Embeddings.load(self.spark, paths["ranking_model_path"])
            scored_df = model.score(
                validation_df.filter(is_finite(rating)), "predicted"
            )
            return (
                scored_df.agg(root_mean_squared_error(rating, "predicted"))
                .first()
                .asDict()
            )

        retrieval_metrics, ranking_metrics = run_concurrently(
            self.spark, compute_hit_rates, compute_rmse
        )
        self.output("metrics").replace(
            self.outcome(retrieval_metrics | ranking_metrics, METRICS_SCHEMA)
        )
        winner = (
            paths if retrieval_metrics["best_model"] == CHALLENGER else champion_entry
        )
        return (
            retrieval_metrics
            | ranking_metrics
            | {"winner_path": winner["retrieval_model_path"]}
        )

    def _recommend(self, winner_path: str, paths: Result) -> Result:
        best_model = Embeddings.load(self.spark, winner_path)
        top_n = self.settings.top_n
        candidates = top_candidates(
            best_model, self._read("users"), self._read("catalog"), top_n
        )
        candidates = self.output("candidates").replace(candidates)
        ranked_df = rerank(
            candidates, Embeddings.load(self.spark, paths["ranking_model_path"])
        )
        return {"path": self.publish("prediction", ranked_df)}

    def _register(self, results: Result, paths: Result) -> Result:
        """Register the models. Vocabularies grow with the data, so only their paths are stored."""
        users, items = Embeddings.tables(self.spark, results["winner_path"])
        self.register(
            results["best_model"] == CHALLENGER,
            **paths,
            user_vocabulary_path=users.path,
            catalog_vocabulary_path=items.path,
            embedding_dimension=users.version().notes["dimension"],
        )
        return {"tag": self.own_entry()["tag"]}
