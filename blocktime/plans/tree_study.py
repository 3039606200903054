"""A study of tree models on prepared samples: single and tuned decision trees, a random forest and GBT."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from blocktime.functions.risk import DECISION_THRESHOLD
from blocktime.ml.grid_search import TREE_GRID, GridPoint, search_grid
from blocktime.ml.missing_values import NAN_SAFE_BOOSTING, fit_nan_safe_boosting
from blocktime.ml.samples import Samples, get_training_split, with_class_weights
from blocktime.ml.trees import (
    BOOSTED,
    FOREST,
    TreeModel,
    TreeSettings,
    add_probability,
    ranked_importances,
)
from blocktime.operators.metrics import (
    CONFUSION_COUNTS,
    classification_metrics,
    roc_points,
)
from blocktime.operators.sampling import TEST, TRAIN
from blocktime.plans import tables
from blocktime.plans.reports import Report, as_json, report
from blocktime.session import cached, create_local_dataframe, map_concurrently
from blocktime.sources.lake import Batch, Lake

BALANCED_TREE = TreeSettings(
    FOREST,
    trees=1,
    max_depth=15,
    min_leaf_rows=50,
    features_per_split="sqrt",
    balanced=True,
)
RANKING_TREE = TreeSettings(
    FOREST,
    trees=1,
    max_depth=15,
    min_leaf_rows=50,
    features_per_split="all",
    balanced=True,
)
ENSEMBLES = {
    "random_forest": TreeSettings(
        FOREST, trees=100, max_depth=15, min_leaf_rows=25, balanced=True
    ),
    "gradient_boosting": TreeSettings(BOOSTED, trees=100, max_depth=6, step_size=0.1),
}
TUNED_TREE = "decision_tree"
TOP_FEATURE_COUNT = 20

_RESULT_TYPES = {
    "model": "string",
    **dict.fromkeys(
        ("train_rows", "test_rows", "test_positives", *CONFUSION_COUNTS), "bigint"
    ),
    **dict.fromkeys(
        ("accuracy", "precision", "recall", "f1_score", "auc_roc"), "double"
    ),
}


def train_and_score_balanced_tree(
    lake: Lake, samples: Samples, settings: TreeSettings = BALANCED_TREE
) -> DataFrame:
    """Train, evaluate and save a single tree on samples with no missing features, and return them scored."""
    complete_samples = samples.complete()
    tree = _fit(complete_samples, settings)
    scored_df = _score_vectors(complete_samples.rows, tree)
    _evaluate_and_save(lake, "balanced_tree", tree, scored_df)
    return scored_df


def feature_importances(
    samples: Samples, settings: TreeSettings = RANKING_TREE
) -> DataFrame:
    """Fit a tree on the training samples with no missing features and return its top features by importance."""
    return _build_importances_table(samples, _fit(samples.complete(), settings))


def tune_tree(
    lake: Lake, samples: Samples, grid: Sequence[TreeSettings] = TREE_GRID
) -> DataFrame:
    """Run a grid search, then refit, evaluate and save the best model. Return one row per grid point."""
    complete_samples = samples.complete()
    with cached(
        with_class_weights(get_training_split(complete_samples.rows))
    ) as train_df:
        grid_points = search_grid(train_df, len(samples.features), grid)
        best_point = _select_best_grid_point(grid_points)
        tree = best_point.settings.fit(train_df)
    train_count = _evaluate_and_save(
        lake, TUNED_TREE, tree, _score_vectors(complete_samples.rows, tree)
    )["train_rows"]

    def to_result_row(point: GridPoint) -> tuple:
        hyperparams = (
            point.settings.max_depth,
            point.settings.min_leaf_rows,
            point.settings.features_per_split,
        )
        return (
            *hyperparams,
            train_count,
            point.fold_f1,
            point.cv_f1,
            point is best_point,
        )

    return create_local_dataframe(
        lake.spark,
        map(to_result_row, grid_points),
        "max_depth int, min_leaf_rows int, features_per_split string, train_rows bigint, fold_f1 array<double>, "
        "cv_f1 double, is_best boolean",
    )


def train_nan_safe_gbt(
    lake: Lake, samples: Samples, settings: TreeSettings = NAN_SAFE_BOOSTING
) -> tuple[DataFrame, Report]:
    """Train, evaluate and save a GBT model that handles missing features. Return all scored samples and the report."""
    pipeline = fit_nan_safe_boosting(samples, settings)
    *preprocessing_stages, classifier = pipeline.stages
    scored_df = _score_vectors(
        PipelineModel(preprocessing_stages).transform(samples.rows), classifier
    )
    results = _evaluate_and_save(
        lake, "nan_safe_boosting", pipeline, scored_df, rounds=classifier.getNumTrees
    )
    return scored_df.withColumn("missing_features", samples.missing_features()), results


def compare_models(
    lake: Lake,
    samples: Samples,
    keep_incomplete: bool = False,
    grid: Sequence[TreeSettings] = TREE_GRID,
    ensembles: Mapping[str, TreeSettings] = ENSEMBLES,
) -> DataFrame:
    """Train a tuned tree and the ensembles on the complete samples, save them and compare them on the test split.

    If `keep_incomplete` is set and any sample has missing features, train only the NaN-safe GBT model instead of
    dropping those samples.
    """
    split_summaries = [row.asDict() for row in samples.check().collect()]
    report("prepared_samples", sides=split_summaries)
    if keep_incomplete and any(
        summary["model_route"] == "nan_safe_boosting" for summary in split_summaries
    ):
        return _build_results_table(lake, [train_nan_safe_gbt(lake, samples)[1]])

    complete_samples = samples.complete()
    with cached(
        with_class_weights(get_training_split(complete_samples.rows))
    ) as train_df:

        def train_and_evaluate(model_name: str) -> Report:
            settings = (
                ensembles.get(model_name)
                or _select_best_grid_point(
                    search_grid(train_df, len(samples.features), grid)
                ).settings
            )
            model = settings.fit(train_df)
            scored_df = _score_vectors(complete_samples.rows, model)
            if model_name == TUNED_TREE:
                _write_diagnostics(
                    lake,
                    _build_importances_table(samples, model),
                    scored_df.filter(col("data_split") == TEST),
                )
            return _evaluate_and_save(lake, model_name, model, scored_df)

        return _build_results_table(
            lake,
            map_concurrently(lake.spark, train_and_evaluate, [TUNED_TREE, *ensembles]),
        )


def _fit(complete_samples: Samples, settings: TreeSettings) -> TreeModel:
    return settings.fit(
        with_class_weights(get_training_split(complete_samples.rows, settings.seed))
    )


def _select_best_grid_point(grid_points: Sequence[GridPoint]) -> GridPoint:
    return max(grid_points, key=lambda point: point.cv_f1)


def _score_vectors(vectors_df: DataFrame, model: TreeModel) -> DataFrame:
    scored_df = add_probability(vectors_df, model, "probability")
    return scored_df.withColumn(
        "prediction", (col("probability") > DECISION_THRESHOLD).cast("double")
    )


def _build_importances_table(samples: Samples, model: TreeModel) -> DataFrame:
    ranked_features = enumerate(ranked_importances(model, TOP_FEATURE_COUNT), start=1)
    rows = [
        (samples.features[index], importance, rank)
        for rank, (index, importance) in ranked_features
    ]
    return create_local_dataframe(
        samples.rows.sparkSession,
        rows,
        "feature string, importance double, importance_rank int",
    )


def _evaluate_and_save(
    lake: Lake, model_name: str, model: Model, scored_df: DataFrame, **details: object
) -> Report:
    """Evaluate a model on the train and test splits, and save it with its metrics to a new lake directory."""
    probability_by_split = {
        split: when(col("data_split") == split, col("probability"))
        for split in (TRAIN, TEST)
    }
    metrics_df = classification_metrics(
        scored_df.select("data_split", "label", "probability"), probability_by_split
    )
    metrics_by_split = {row.model: row.asDict() for row in metrics_df.collect()}
    train_metrics = metrics_by_split[TRAIN]
    test_metrics = metrics_by_split[TEST]
    results = (
        test_metrics
        | details
        | {
            "model": model_name,
            "train_rows": sum(train_metrics[key] for key in CONFUSION_COUNTS),
            "test_rows": sum(test_metrics[key] for key in CONFUSION_COUNTS),
            "test_positives": test_metrics["tp"] + test_metrics["fn"],
            "train_accuracy": train_metrics["accuracy"],
        }
    )
    output_dir = lake.root / "tree_study" / model_name / Batch.new().id
    model.save((output_dir / "model").uri)
    (output_dir / "results.json").create_text(as_json(results))
    return report("tree_study", **results, saved_in=output_dir.uri)


def _write_diagnostics(
    lake: Lake, importances_df: DataFrame, test_df: DataFrame
) -> None:
    lake.overwrite(tables.TREE_IMPORTANCES, importances_df)
    lake.overwrite(
        tables.TREE_CONFUSION,
        test_df.groupBy("label", "prediction").agg(count("*").alias("sample_count")),
    )
    # Skip rounding, which would merge thresholds. A tree has one probability per leaf, so its ROC curve stays small.
    lake.overwrite(
        tables.TREE_ROC, roc_points(test_df, {TUNED_TREE: 100 * col("probability")})
    )


def _build_results_table(lake: Lake, results: Sequence[Report]) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    return create_local_dataframe(
        lake.spark,
        [[result[name] for name in _RESULT_TYPES] for result in results],
        schema,
    )
