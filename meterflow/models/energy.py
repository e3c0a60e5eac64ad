"""30-day energy forecasting with gradient-boosted regression trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from meterflow.errors import InvalidModelError
from meterflow.models.arrays import scatter_to_valid_rows, feature_matrix
from meterflow.models.saved import load_model, save_model, read_model_rows
from meterflow.models.trees import Trees, node_field, node_values
from meterflow.operators.features import WEATHER_FEATURES, assemble_features
from meterflow.operators.splits import TEST, TRAIN

NODE_TYPE = pa.struct(
    {
        "node_no": pa.int32(),
        "split_feature": pa.string(),
        "split_at": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_kwh": pa.float64(),
    }
)
TREES_SCHEMA = pa.schema({"tree_id": pa.int64(), "nodes": pa.list_(NODE_TYPE)})
_SAVED_FIELDS = ["tree_id", "nodes.split_feature", "nodes.leaf_kwh"]


class EnergyModel:
    """Tree ensemble with one row per boosting round in ``trees``. Values < ``split_at`` go to the left child."""

    def __init__(
        self, trees: pa.Table, features: Sequence[str] = tuple(WEATHER_FEATURES)
    ):
        self.trees, self.features = trees, list(features)
        split_features = node_field(trees, "split_feature")
        feature_indices = pc.index_in(
            split_features, pa.array(self.features, split_features.type)
        )
        if feature_indices.null_count > split_features.null_count:
            raise InvalidModelError(
                f"The energy model splits on a feature outside {self.features}."
            )
        self._walk = Trees(
            trees,
            feature_indices.fill_null(0).to_numpy(),
            node_values(trees, "split_at"),
        )
        self._leaf_kwh = node_values(trees, "leaf_kwh")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EnergyModel:
        trees, properties = load_model(spark, path, "energy", _SAVED_FIELDS)
        return cls(trees, properties.get("features", WEATHER_FEATURES))

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(spark, path, self.trees, {"features": self.features})

    def require_features(self, features: Sequence[str]) -> None:
        """Raise ``InvalidModelError`` unless the model was trained on exactly these features, in this order."""
        if list(features) != self.features:
            raise InvalidModelError(
                f"The energy model takes {self.features}, but is served {list(features)}."
            )

    def contributions(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the predictions for ``values`` (rows x features)."""
        return (self._leaf_kwh.take(leaf_ids) for leaf_ids in self._walk.leaves(values))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict kWh for each row of ``values`` (rows x features)."""
        return sum(self.contributions(values))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_kwh``, which is null for rows with incomplete features (see ``assemble_features``)."""

        def predict_batch(vectors: pa.Array) -> pa.Array:
            return scatter_to_valid_rows(vectors, self.predict(self._matrix(vectors)))

        predicted_kwh = arrow_udf(predict_batch, "double")("features").alias(
            "predicted_kwh"
        )
        return assemble_features(df, self.features).select(*df.columns, predicted_kwh)

    def learning_curve(self, df: DataFrame, patience: int = 10) -> DataFrame:
        """Compute train and test RMSE per boosting round, up to where early stopping would have ended training.

        ``df`` must contain the features, ``target_kwh`` and ``split``. All rounds are evaluated in a single pass.
        """

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rounds = np.arange(1, self.trees.num_rows + 1, dtype=np.int32)
            for batch in batches:
                for split in (TRAIN, TEST):
                    subset = batch.filter(pc.equal(batch["split"], split))
                    errors = -subset["target_kwh"].to_numpy()
                    sse_by_round = []
                    for contribution in self.contributions(
                        self._matrix(subset["features"])
                    ):
                        errors += contribution
                        sse_by_round.append(errors @ errors)
                    constant_cols = {
                        "split": pa.repeat(split, len(rounds)),
                        "rows": pa.repeat(subset.num_rows, len(rounds)),
                    }
                    yield pa.record_batch(
                        {"round_no": rounds, "squares": sse_by_round, **constant_cols}
                    )

        def rmse(split: str):
            in_split = when(col("split") == split, 1)
            return sqrt(
                try_divide(
                    F.sum(in_split * col("squares")), F.sum(in_split * col("rows"))
                )
            )

        curve = (
            assemble_features(df, self.features)
            .select("features", "target_kwh", "split")
            .dropna()
            .mapInArrow(
                sum_squared_errors,
                "round_no int, squares double, split string, rows bigint",
            )
            .groupBy("round_no")
            .agg(rmse(TRAIN).alias("train_rmse"), rmse(TEST).alias("test_rmse"))
        )
        return _apply_early_stopping(
            curve.filter(col("test_rmse").isNotNull()), patience
        )

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(-1, len(self.features))


def _apply_early_stopping(curve: DataFrame, patience: int) -> DataFrame:
    """Truncate the learning curve (only one row per tree) after ``patience`` rounds without improvement."""
    running_window = Window.orderBy("round_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best_round = min_by("round_no", struct("test_rmse", "round_no"))
    max_prior_wait = F.max("_waited").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        curve.withColumn("_waited", col("round_no") - best_round.over(running_window))
        .withColumn("_ran", coalesce(max_prior_wait, lit(0)) < patience)
        .filter("_ran")
        .select(
            "round_no",
            "train_rmse",
            "test_rmse",
            (col("round_no") == best_round.over(full_window)).alias("is_best"),
        )
    )


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """Rank the features used by the model at ``path`` by their number of ``splits``."""
    trees, _ = read_model_rows(spark, path, "energy", _SAVED_FIELDS)
    internal_nodes = trees.select(
        explode("nodes.split_feature").alias("feature")
    ).dropna()
    split_counts = internal_nodes.groupBy("feature").agg(count("*").alias("splits"))
    rank_window = Window.orderBy(desc("splits"), "feature")
    return split_counts.withColumn("importance_rank", row_number().over(rank_window))


def predict_per_meter(
    trees: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``predicted_kwh`` to complete daily feature rows using each meter's ``trees``.

    Meters without trees are dropped.
    """

    def predict_group(group: pa.Table, meter_trees: pa.Table) -> pa.Table:
        if not meter_trees.num_rows:
            return group.slice(0, 0).append_column(
                "predicted_kwh", pa.array([], pa.float64())
            )
        model = EnergyModel(meter_trees.sort_by("tree_id"), features)
        return group.append_column(
            "predicted_kwh", pa.array(model.predict(feature_matrix(group, features)))
        )

    schema = df.withColumn("predicted_kwh", lit(None).cast("double")).schema
    return (
        df.groupBy("meter_id")
        .cogroup(trees.groupBy("meter_id"))
        .applyInArrow(predict_group, schema)
    )
