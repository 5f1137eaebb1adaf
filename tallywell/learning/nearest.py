"""K-nearest neighbours (k-NN) classifier. The fitted model is a persisted table of training rows."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywell.functions.answers import recode
from tallywell.functions.sql import extend, project
from tallywell.learning.matrices import Matrices, Name
from tallywell.operators.neighbours import (
    Minkowski,
    nearest_neighbours,
    neighbour_votes,
)
from tallywell.session import run_concurrently
from tallywell.sources.outputs import Table, Workspace


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN hyperparameters. ``weights`` is 'uniform' or 'distance', and ``power`` is the Minkowski exponent."""

    neighbours: int = 5
    weights: str = "uniform"
    power: int = 2


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model that references one ``group`` in a table of training vectors."""

    settings: NeighbourSettings
    classes: int
    table_path: str
    group: int

    def moved_to(self, table: Table) -> "NeighbourModel":
        """Overwrite ``table`` with this model's training vectors and return a model that references it."""
        table.replace(
            Table(table.spark, self.table_path).read().filter(f"group = {self.group}")
        )
        return replace(self, table_path=table.path)


def fit_neighbours(
    matrices: Matrices, settings: Mapping[Name, NeighbourSettings]
) -> dict[Name, NeighbourModel]:
    """Fit one k-NN model per matrix. Group IDs follow the order of ``settings``."""
    # Cap the copies of each row at the largest k, since further duplicates cannot affect a vote.
    max_k = max(config.neighbours for config in settings.values())
    train_df = matrices.to_frame(list(settings), held_out=False)
    exploded_df = extend(
        train_df, {"copy_no": f"explode(sequence(1, least(copies, {max_k})))"}
    )
    table = Workspace.fresh(matrices.spark, "neighbours").table("training_vectors")
    table.replace(
        project(
            exploded_df,
            ["group", "label", "vector"],
            {"id": "if(copy_no = 1, id, xxhash64(id, copy_no))"},
        )
    )
    return {
        name: NeighbourModel(settings[name], matrices.classes, table.path, group)
        for group, name in enumerate(settings)
    }


def predict_knn_probabilities(
    query_df: DataFrame, models: Iterable[NeighbourModel]
) -> DataFrame:
    """Predict class probabilities for rows of ``group``, ``id`` and ``vector``, using each group's model.

    Models with the same table and distance metric share a single search, run with the largest k among them.
    """
    models_by_search = defaultdict(list)
    for model in models:
        models_by_search[model.table_path, model.settings.power].append(model)

    def predict_batch(model_batch: list[NeighbourModel]) -> DataFrame:
        settings = {model.group: model.settings for model in model_batch}
        num_classes = model_batch[0].classes
        k_by_group = {group: config.neighbours for group, config in settings.items()}
        group_filter = col("group").isin(list(settings))
        train_df = (
            Table(query_df.sparkSession, model_batch[0].table_path)
            .read()
            .filter(group_filter)
        )
        metric = Minkowski(model_batch[0].settings.power)
        neighbours_df = nearest_neighbours(
            train_df, query_df.filter(group_filter), max(k_by_group.values()), metric
        )
        votes_df = neighbour_votes(
            neighbours_df.filter(f"place <= {recode('group', k_by_group)}"), num_classes
        )
        is_weighted = recode(
            "group",
            {group: config.weights == "distance" for group, config in settings.items()},
        )
        probability_exprs = {
            f"p_{label}": f"if({is_weighted}, weighted_{label}, p_{label})"
            for label in range(num_classes)
        }
        return project(votes_df, ["group", "id"], probability_exprs)

    jobs = (
        partial(predict_batch, model_batch) for model_batch in models_by_search.values()
    )
    return reduce(DataFrame.union, run_concurrently(query_df.sparkSession, jobs))
