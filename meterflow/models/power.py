"""Next-minute power forecasting with an LSTM that takes a meter's last 30 scaled readings as one time step.

With a single step and a zero initial state, the forget gate and recurrent weights have no effect, so the model
reduces to ``h = sigmoid(output) * tanh(sigmoid(input) * tanh(cell))``, followed by one linear output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, when

from meterflow.models.arrays import empty_aligned, scatter_to_valid_rows
from meterflow.models.saved import load_model, save_model
from meterflow.operators.lookback import (
    BLOCKS_PER_SALT,
    LOOK_BACK,
    split_blocks,
    unpack_forecasts,
)
from meterflow.operators.skew import salted_join

GATES = ("input", "output", "cell")
_UNIT_COLUMNS = [f"{gate}_{param}" for gate in GATES for param in ("weights", "bias")]
# Histories per scoring batch, sized to keep the activations in the CPU cache.
_SCORING_BATCH_SIZE = 128
# A task receives thousands of blocks at once. Process this many at a time to bound working memory.
_LISTS_PER_BATCH = 32
# Spark's Arrow batches have a fixed row count, so short blocks keep each batch to a few megabytes.
_SAMPLES_PER_LIST = 96


class PowerModel:
    """Single-step LSTM whose parameters are views into the flat ``weights`` vector."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.units = (len(weights) - 1) // (len(GATES) * (LOOK_BACK + 1) + 1)
        # Layout per gate and unit: one weight per history value, oldest first, followed by the bias.
        self.gates = weights[: -self.units - 1].reshape(
            len(GATES), self.units, LOOK_BACK + 1
        )
        self.dense = weights[-self.units - 1 : -1]
        self.dense_bias = weights[-1:]

    def __reduce__(self):
        return type(self), (self.weights,)

    @classmethod
    def zeros(cls, units: int, dtype: type = np.float64) -> PowerModel:
        return cls(np.zeros(units * (len(GATES) * (LOOK_BACK + 1) + 1) + 1, dtype))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PowerModel:
        units, _ = load_model(
            spark,
            path,
            "power",
            ["unit_id", *_UNIT_COLUMNS, "dense_weight", "dense_bias"],
        )
        model = cls.zeros(units.num_rows)
        for gate, name in zip(model.gates, GATES):
            gate[:, :-1], gate[:, -1] = (
                units[f"{name}_weights"].to_pylist(),
                units[f"{name}_bias"].to_numpy(),
            )
        model.dense[:], model.dense_bias[:] = (
            units["dense_weight"].to_numpy(),
            units["dense_bias"][0].as_py(),
        )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {"unit_id": np.arange(1, self.units + 1)}
        for gate, name in zip(self.gates, GATES):
            columns |= {
                f"{name}_weights": gate[:, :-1].tolist(),
                f"{name}_bias": gate[:, -1].tolist(),
            }
        columns |= {
            "dense_weight": self.dense.tolist(),
            "dense_bias": self.dense_bias.tolist() * self.units,
        }
        save_model(spark, path, pa.table(columns), {})

    def activations(
        self, inputs: np.ndarray, gates: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill and return ``gates`` (gates x units x samples) and ``state``, the cell state's tanh (units x samples).

        Each row of ``inputs`` is a scaled history followed by a 1 for the bias term.
        """
        np.matmul(
            self.gates.reshape(-1, LOOK_BACK + 1),
            inputs.T.copy(),
            gates.reshape(-1, len(inputs)),
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, which cannot overflow.
        sigmoids = gates[:2]
        sigmoids *= 0.5
        np.tanh(gates, out=gates)
        sigmoids += 1
        sigmoids *= 0.5
        return gates, np.tanh(np.multiply(gates[0], gates[2], state), state)

    def predict(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Predict the next value for the lookback window at each offset in ``starts``. ``values`` must be scaled."""
        windows = sliding_window_view(
            np.pad(values.astype(self.weights.dtype), (0, LOOK_BACK + 1)), LOOK_BACK + 1
        )
        # Pad the last batch, because a smaller batch would have different floating-point rounding.
        batches = np.pad(starts, (0, -len(starts) % _SCORING_BATCH_SIZE)).reshape(
            -1, _SCORING_BATCH_SIZE
        )
        predictions = np.empty(batches.shape)
        buffer = empty_aligned(
            (len(GATES) + 1, self.units, _SCORING_BATCH_SIZE), self.weights.dtype
        )
        for batch, output in zip(batches, predictions):
            inputs = windows[batch]
            inputs[:, -1] = 1
            gates, state = self.activations(inputs, buffer[:-1], buffer[-1])
            output[:] = self.dense @ np.multiply(gates[1], state, state)
        return predictions.ravel()[: len(starts)] + self.dense_bias

    def transform(self, windows: DataFrame) -> DataFrame:
        """Add a scaled next-step ``prediction`` for each scaled ``history``; null unless the history has 30 values."""

        def predict_batch(histories: pa.Array) -> pa.Array:
            values = histories.flatten().to_numpy(zero_copy_only=False)
            return scatter_to_valid_rows(
                histories, self.predict(values, np.arange(0, len(values), LOOK_BACK))
            )

        full_history = when(size("history") == LOOK_BACK, col("history"))
        return windows.withColumn(
            "prediction", arrow_udf(predict_batch, "double")(full_history)
        )

    def predict_blocks(self, blocks: DataFrame) -> DataFrame:
        """Forecast every reading from ``build_history_blocks``. See ``unpack_forecasts`` for the output schema."""

        def forecast_batch(scaled: pa.Array) -> pa.Array:
            return self.forecast_lists(scaled)

        sub_blocks = split_blocks(blocks, _SAMPLES_PER_LIST)
        return unpack_forecasts(
            sub_blocks.withColumn(
                "forecasts", arrow_udf(forecast_batch, "array<double>")("rows.scaled")
            )
        )

    def forecast_lists(self, scaled: pa.Array) -> pa.Array:
        """For each list of scaled values, predict every position that has a full lookback window."""
        offsets = np.append(
            0, np.cumsum(np.maximum(scaled.value_lengths().to_numpy() - LOOK_BACK, 0))
        )
        predictions = np.empty(offsets[-1])
        for batch_start in range(0, len(scaled), _LISTS_PER_BATCH):
            values, starts, _ = extract_block_samples(
                scaled.slice(batch_start, _LISTS_PER_BATCH)
            )
            predictions[offsets[batch_start] : offsets[batch_start] + len(starts)] = (
                self.predict(values, starts)
            )
        return pa.ListArray.from_arrays(
            offsets, pa.array(predictions, from_pandas=True)
        )


def extract_block_samples(
    scaled: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a list array's flattened values, each lookback window's start offset, and the sample count per list."""
    lengths = scaled.value_lengths().to_numpy()
    sample_counts = np.maximum(lengths - LOOK_BACK, 0)
    skip_counts = lengths - sample_counts
    starts = np.arange(sample_counts.sum()) + np.repeat(
        np.cumsum(skip_counts) - skip_counts, sample_counts
    )
    return scaled.flatten().to_numpy(zero_copy_only=False), starts, sample_counts


def predict_per_meter(networks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Forecast like ``predict_blocks``, using each meter's ``weights``. Meters without a model are dropped."""

    def forecast_batch(scaled: pa.Array, weights: pa.Array) -> pa.Array:
        models = (
            PowerModel(vector.values.to_numpy().astype(np.float64))
            for vector in weights
        )
        return pa.concat_arrays(
            [model.forecast_lists(scaled.slice(i, 1)) for i, model in enumerate(models)]
        )

    meter_weights = networks.select("meter_id", "weights")
    joined = salted_join(
        blocks, meter_weights, ["meter_id"], "block", rows_per_salt=BLOCKS_PER_SALT
    )
    forecasts = arrow_udf(forecast_batch, "array<double>")("rows.scaled", "weights")
    return unpack_forecasts(joined.withColumn("forecasts", forecasts).drop("weights"))
