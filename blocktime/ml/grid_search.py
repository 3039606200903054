"""Grid search over decision tree hyperparameters, scored by cross-validated F1."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from blocktime.errors import TrainingDataError
from blocktime.ml.samples import with_class_weights
from blocktime.ml.trees import FOREST, Outcomes, TreeSettings, outcomes_by_depth
from blocktime.session import map_concurrently

GRID_FOLDS = 3
# Number of trees trained concurrently on each fold.
TREES_PER_FOLD = 3
TREE_GRID = tuple(
    TreeSettings(
        FOREST,
        trees=1,
        max_depth=depth,
        min_leaf_rows=leaf,
        features_per_split=subset,
        balanced=True,
    )
    for depth, leaf, subset in product(
        (10, 15, 20, 25), (25, 50, 100), ("sqrt", "log2", "all")
    )
)


@dataclass(frozen=True)
class GridPoint:
    settings: TreeSettings
    fold_f1: tuple[float, ...]

    @property
    def cv_f1(self) -> float:
        return fmean(self.fold_f1)


def search_grid(
    train_df: DataFrame,
    feature_count: int,
    grid: Sequence[TreeSettings] = TREE_GRID,
    num_folds: int = GRID_FOLDS,
) -> list[GridPoint]:
    """Cross-validate every grid point on the same folds of `train_df`, the output of `training_rows`.

    Points guaranteed to produce the same tree share one fit: those whose subset strategies sample the same number
    of features, and those whose max depth was not reached by a tree with a higher limit. On large datasets,
    shallower trees are obtained by truncating the deepest one.
    """
    spark = train_df.sparkSession
    fold_col = floor(col("draw") * num_folds)
    if train_df.select(fold_col).distinct().count() < num_folds:
        raise TrainingDataError(
            f"There are too few training rows for {num_folds} folds"
        )

    fit_groups = defaultdict(list)
    for settings in grid:
        subset_size = str(settings.features_drawn(feature_count))
        fit_groups[
            replace(settings, max_depth=0, features_per_split=subset_size)
        ].append(settings)

    def evaluate_fold(fold: int) -> dict[TreeSettings, Outcomes]:
        fit_df = with_class_weights(train_df.filter(fold_col != fold))
        return outcomes_by_depth(
            fit_df,
            train_df.filter(fold_col == fold),
            list(fit_groups.values()),
            TREES_PER_FOLD,
        )

    fold_results = map_concurrently(spark, evaluate_fold, range(num_folds))
    return [
        GridPoint(
            settings, tuple(_f1_score(outcomes[settings]) for outcomes in fold_results)
        )
        for settings in grid
    ]


def _f1_score(outcomes: Outcomes) -> float:
    return (
        2 * outcomes.hits / (outcomes.flagged + outcomes.positives)
        if outcomes.hits
        else 0.0
    )
