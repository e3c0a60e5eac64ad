"""Anomaly detection with an isolation forest on power readings (Liu, Ting and Zhou, 2008).

With a single feature, the forest reduces to a step function of power. Scoring is therefore one binary search
instead of a traversal of every tree, and labelling alone takes only a few comparisons in the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    isnan,
    lit,
    pmod,
    when,
    xxhash64,
)

from meterflow.models.saved import load_model, save_model
from meterflow.models.trees import Trees, node_values
from meterflow.operators.anomalies import label_anomalies, count_readings_by_score
from meterflow.operators.skew import ROWS_PER_SALT, find_hot_keys, replicate_rows
from meterflow.sources.scratch import materialize

# Number of readings sampled to train each tree.
SAMPLE_SIZE = 256
_EULER_GAMMA = 0.5772156649
# Above this many decision boundaries, use the scoring UDF instead of inlining comparisons in the query plan.
_MAX_INLINE_FLIPS = 128


def average_path_length(n_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` values."""
    n_others = np.maximum(n_samples - 1, 1)
    return np.where(
        n_samples > 2,
        2 * (np.log(n_others) + _EULER_GAMMA) - 2 * n_others / (n_others + 1),
        np.equal(n_samples, 2),
    )


def path_length_to_score(mean_length: np.ndarray, sample_size: int) -> np.ndarray:
    """Convert mean path lengths to anomaly scores: near 1 for short paths, 0.5 for average ones."""
    return (
        2 ** (-mean_length / average_path_length(sample_size))
        if sample_size > 1
        else np.full_like(mean_length, 0.5)
    )


class ScoreSteps(NamedTuple):
    """Step function from power to score, where ``scores[i]`` applies on ``(cuts[i - 1], cuts[i]]``."""

    cuts: np.ndarray
    scores: np.ndarray

    def score(self, power_kw: pa.Array | pa.ChunkedArray) -> pa.Array:
        values = power_kw.to_numpy(zero_copy_only=False)
        return pa.array(
            self.scores[np.searchsorted(self.cuts, values)], mask=np.isnan(values)
        )


class PathSteps(NamedTuple):
    """Storage format for a forest: the total path length at each step of ``ScoreSteps``, delta-encoded.

    Unlike the scores, the deltas have low cardinality and compress well.
    """

    cuts: np.ndarray
    path_changes: np.ndarray
    trees: int
    sample_size: int

    def scores(self) -> ScoreSteps:
        if not len(self.cuts):
            return ScoreSteps(self.cuts, np.array([0.5]))
        return ScoreSteps(
            self.cuts,
            path_length_to_score(
                np.cumsum(self.path_changes) / self.trees, self.sample_size
            ),
        )


class AnomalyModel:
    """Isolation forest with one row per tree in ``trees``. Values <= ``split_at`` go to the left child.

    Scores above ``score_limit`` are anomalies. The default threshold flags nothing.
    """

    def __init__(
        self, trees: pa.Table, score_limit: float = 1.0, sample_size: int = SAMPLE_SIZE
    ):
        self.trees = trees.select(["tree_id", "nodes"])
        self.score_limit = score_limit
        self.sample_size = sample_size
        split_at = node_values(trees, "split_at")
        cuts = np.unique(split_at[node_values(trees, "left_node") > 0])
        ensemble = Trees(
            trees, np.zeros(len(split_at), int), np.nextafter(split_at, np.inf)
        )
        path_lengths = ensemble.depths() + average_path_length(
            node_values(trees, "leaf_size")
        )
        upper_bounds = np.append(cuts, np.inf)[:, None]
        mean_length = (
            sum(path_lengths[leaf_ids] for leaf_ids in ensemble.leaves(upper_bounds))
            / trees.num_rows
        )
        self.steps = ScoreSteps(cuts, path_length_to_score(mean_length, sample_size))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        trees, properties = load_model(
            spark, path, "anomaly", ["tree_id", "nodes.leaf_size", "score_limit"]
        )
        return cls(
            trees,
            trees["score_limit"][0].as_py(),
            properties.get("sample_size", SAMPLE_SIZE),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        trees = self.trees.append_column(
            "score_limit", pa.repeat(self.score_limit, self.trees.num_rows)
        )
        save_model(spark, path, trees, {"sample_size": self.sample_size})

    def score(self, power_kw: Column) -> Column:
        """Return the anomaly score, between 0 and 1."""
        steps = self.steps

        def score_batch(batch: pa.Array) -> pa.Array:
            return steps.score(batch)

        return arrow_udf(score_batch, "double")(power_kw)

    def is_anomaly(self, power_kw: Column) -> Column:
        """Return whether the score is strictly above ``score_limit``."""
        flagged = self.steps.scores > self.score_limit
        boundaries = self.steps.cuts[flagged[:-1] != flagged[1:]].tolist()
        if len(boundaries) > _MAX_INLINE_FLIPS:
            return self.score(power_kw) > self.score_limit

        def build_expr(low: int, high: int) -> Column:
            if low == high:
                return lit(bool(flagged[0]) ^ (low % 2 == 1))
            mid = (low + high) // 2
            return when(power_kw <= boundaries[mid], build_expr(low, mid)).otherwise(
                build_expr(mid + 1, high)
            )

        return when(
            power_kw.isNotNull() & ~isnan(power_kw), build_expr(0, len(boundaries))
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly`` and ``is_anomaly`` columns based on ``power_kw``."""
        return label_anomalies(df, self.is_anomaly(col("power_kw")))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``anomaly`` and ``is_anomaly`` columns based on ``power_kw``."""
        return self.label(df.withColumn("score", self.score(col("power_kw"))))

    def score_counts(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Count ``readings`` per group and ``score``, pre-aggregating to avoid scoring duplicate power values."""
        counts = df.groupBy(*group_cols, "power_kw").count()
        return count_readings_by_score(
            counts.withColumn("score", self.score(col("power_kw"))),
            group_cols,
            col("count"),
        )


def score_per_meter(
    forests: DataFrame, df: DataFrame, id_col: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Add ``score`` and ``score_limit`` using each meter's forest. Meters without a forest are dropped.

    ``forests`` has one row per meter, with ``score_limit`` and the fields of ``PathSteps`` or ``ScoreSteps``. To
    handle skew, hot meters are salted by ``id_col`` and their forests are replicated once per salt. Rows and
    forests are shuffled once.
    """
    valid_df = df.filter(col("meter_id").isNotNull())
    row_counts = materialize(valid_df.groupBy("meter_id").count())
    num_salts = ceil(col("count") / rows_per_salt).alias("_slices")
    hot_keys = broadcast(
        find_hot_keys(row_counts, ["meter_id"], rows_per_salt).select(
            "meter_id", num_salts
        )
    )
    salt = pmod(xxhash64(id_col), coalesce("_slices", lit(1)))
    salted_df = valid_df.join(hot_keys, "meter_id", "left").select(
        *df.columns, salt.alias("_slice")
    )
    cold_forests = forests.join(row_counts, "meter_id", "left_semi").join(
        hot_keys, "meter_id", "left_anti"
    )
    hot_forests = replicate_rows(
        forests.join(hot_keys, "meter_id"), "meter_id", col("_slices"), "_slice"
    ).drop("_slices")
    salted_forests = hot_forests.unionByName(cold_forests.withColumn("_slice", lit(0)))

    def score_group(group: pa.Table, forest: pa.Table) -> pa.Table:
        scores = thresholds = pa.array([], pa.float64())
        if forest.num_rows:
            scores = _load_score_steps(forest).score(group["power_kw"])
            thresholds = pa.repeat(forest["score_limit"][0], group.num_rows)
        matched = group.drop_columns("_slice").slice(0, len(scores))
        return matched.append_column("score", scores).append_column(
            "score_limit", thresholds
        )

    schema = df.withColumns(
        {name: lit(None).cast("double") for name in ("score", "score_limit")}
    ).schema
    cogrouped = salted_df.groupBy("meter_id", "_slice").cogroup(
        salted_forests.groupBy("meter_id", "_slice")
    )
    return cogrouped.applyInArrow(score_group, schema)


def _load_score_steps(forest: pa.Table) -> ScoreSteps:
    if "scores" in forest.column_names:
        return ScoreSteps(
            *(forest[name][0].values.to_numpy() for name in ScoreSteps._fields)
        )
    cuts, deltas, num_trees, sample_size = (
        forest[name][0] for name in PathSteps._fields
    )
    return PathSteps(
        cuts.values.to_numpy(),
        deltas.values.to_numpy(),
        num_trees.as_py(),
        sample_size.as_py(),
    ).scores()


def label_per_meter(forests: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``score``, ``anomaly`` and ``is_anomaly`` using each meter's forest."""
    scored = score_per_meter(forests, readings, "reading_id")
    return label_anomalies(scored, col("score") > col("score_limit")).drop(
        "score_limit"
    )
