"""Hot key detection and size estimation for choosing a shuffle strategy."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import exprs
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import collect_as_literal_table

ROWS_PER_TASK = 250_000

# Each probe (sampled row) represents 1/16 of a shuffle partition, within these row count bounds.
_PROBES_PER_PARTITION = 16
_MIN_ROWS_PER_PROBE = 2_000
_MAX_ROWS_PER_PROBE = 1_000_000
_HOT_KEY_PROBE_THRESHOLD = 4
_MAX_PROBES = 65_536


def materialize_and_find_hot_keys(
    rows: DataFrame, key: str, position: str = "0"
) -> tuple[DataFrame, DataFrame | None]:
    """Return the materialized ``rows`` and the keys too large for one task (None if there are none).

    Hot keys are detected by random sampling. Each key is sampled in proportion to its row count,
    regardless of partitioning, so its sorted sample positions (``cuts``) split it into ranges of similar
    size. The sample only affects where rows are processed, never the result. It is capped at 65,536
    rows, which bounds the size of the hot key table and of any table with one row per range.

    Args:
        rows: The DataFrame that will be shuffled by ``key``.
        key: The column that may be skewed.
        position: An expression that orders rows within a key, if the ranges must be contiguous.
    """
    materialized_df = materialize(rows)
    n_rows = materialized_df.count()
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_sample_size = max(
        _PROBES_PER_PARTITION * n_partitions, n_rows // _MAX_ROWS_PER_PROBE
    )
    sample_size = min(
        target_sample_size, n_rows // _MIN_ROWS_PER_PROBE, _MAX_PROBES // 2
    )
    if sample_size < _HOT_KEY_PROBE_THRESHOLD:
        return materialized_df, None
    sample_df = materialized_df.sample(sample_size / n_rows, seed=0).limit(_MAX_PROBES)
    boundaries_df = sample_df.groupBy(key).agg(
        *exprs(f"sort_array(collect_list({position})) AS cuts")
    )
    hot_keys_df = collect_as_literal_table(
        boundaries_df.where(f"size(cuts) >= {_HOT_KEY_PROBE_THRESHOLD}")
    )
    return materialized_df, None if hot_keys_df.isEmpty() else hot_keys_df


def task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count averaging at most ``rows_per_task`` rows each, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, ceil(n_rows / (rows_per_task * n_cores)))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= get_broadcast_threshold(table.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
