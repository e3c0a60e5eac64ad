"""DuckDB reference queries for the jobs that use the saved isolation forest."""

from meterflow.plans.inputs_sql import READINGS

ALERT_MESSAGE = "printf('🚨 Anomaly Detected at **%s** | Power: **%.2f kW**', strftime(ts, '%Y-%m-%d %H:%M'), power_kw)"


def _average_path_length(size: str) -> str:
    return f"if({size} > 2, 2 * (ln({size} - 1) + 0.5772156649) - 2 * ({size} - 1) / {size}, {size} - 1)"


def with_anomaly_scores(input_sql: str) -> str:
    """Build a query that traverses every tree to add an anomaly ``score`` and label for each row's power."""
    return f"""
WITH RECURSIVE input AS MATERIALIZED ({input_sql}),
nodes AS MATERIALIZED (SELECT tree_id, score_limit, unnest(nodes, recursive := true) FROM anomaly_model_trees),
walk AS (
    SELECT power_kw, tree_id, 0 AS node_no, 0 AS steps FROM (SELECT DISTINCT power_kw FROM input), anomaly_model_trees
    UNION ALL
    SELECT power_kw, tree_id, if(power_kw <= split_at, left_node, right_node), steps + 1
    FROM walk JOIN nodes USING (tree_id, node_no) WHERE leaf_size IS NULL
), scores AS (
    SELECT power_kw,
           pow(2, -avg(steps + {_average_path_length("leaf_size")} ORDER BY tree_id) / {_average_path_length("256")}) AS score,
           score > any_value(score_limit) AS is_anomaly
    FROM walk JOIN nodes USING (tree_id, node_no) WHERE leaf_size IS NOT NULL GROUP BY power_kw
)
SELECT input.*, score, if(is_anomaly, -1, 1) AS anomaly, is_anomaly FROM input JOIN scores USING (power_kw)
"""


SCORE_ANOMALIES = with_anomaly_scores(READINGS)

ALERT_LOG = f"""
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, reading_id DESC) AS position,
       reading_id, ts, power_kw, {ALERT_MESSAGE} AS message
FROM ({SCORE_ANOMALIES}) WHERE is_anomaly
"""

MONTHLY_ANOMALY_RATES = f"""
SELECT meter_id, strftime(ts, '%Y-%m') AS month, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
       anomalies / readings AS share, max(power_kw) FILTER (is_anomaly) AS peak_anomaly_kw,
       max(ts) FILTER (is_anomaly) AS last_anomaly_ts
FROM ({SCORE_ANOMALIES}) GROUP BY meter_id, month
"""

ANOMALY_THRESHOLD = f"""
WITH labelled AS MATERIALIZED ({SCORE_ANOMALIES}), ranked AS (
    SELECT list(score ORDER BY score) AS ascending, 0.99::DOUBLE * (count(*) - 1) AS place FROM labelled
), cut AS (
    SELECT ascending[floor(place)::BIGINT + 1] AS low, ascending[ceil(place)::BIGINT + 1] AS high,
           low + (high - low) * (place - floor(place)) AS threshold
    FROM ranked
)
SELECT count(*) AS readings, any_value(cut.threshold) AS threshold,
       count(*) FILTER (score > cut.threshold) AS flagged, count(*) FILTER (is_anomaly) AS flagged_saved
FROM labelled, cut
"""
