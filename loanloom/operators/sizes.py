"""Broadcast and partitioning heuristics that estimate DataFrame size from file sizes, without running a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Below this input size, task startup overhead outweighs the gain from parallelism.
_MIN_TASK_BYTES = 512 * 1024

_ROWS_PER_FITTING_TASK = 100_000
_MAX_FITTING_TASKS = 50_000


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _input_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold."""
    return _input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate allows ``df`` to be broadcast in a join."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to scan all inputs of ``df``, with a minimum of one per core."""
    num_splits = -(-_input_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes())
    return min(
        max(num_splits, df.sparkSession.sparkContext.defaultParallelism), 2**31 - 1
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that fits in a single scan task, to parallelize expensive per-row work.

    An input that is larger, or has enough files, is already read in parallel and is returned unchanged.
    """
    size_bytes = _input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if size_bytes > _get_sql_conf(df).filesMaxPartitionBytes() or num_partitions <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int, min_partitions: int = 1
) -> DataFrame:
    """Repartition and sort by the unique ``key_cols``, so that seeded model fitting is independent of file layout."""
    num_partitions = min(
        min_partitions + row_count // _ROWS_PER_FITTING_TASK, _MAX_FITTING_TASKS
    )
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
