"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.session import map_concurrently
from tillbook.sources.folders import Folder
from tillbook.sources.store import CODEC, Store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tables_to_release: ContextVar[list[str]] = ContextVar("tables_to_release")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def output_store(spark: SparkSession, output_path: str | None) -> Store:
    """Return the store at `output_path`, defaulting to a new scratch folder for a dry run."""
    return Store(spark, output_path or scratch_folder(spark, "output"))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to scratch and read them back, to truncate lineage and survive executor loss.

    Uses Parquet instead of `checkpoint()` so that readers can prune columns and the planner
    has accurate size statistics.
    """
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path, compression=CODEC)
    _tables_to_release.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Iterable[DataFrame], prefix: str) -> list[DataFrame]:
    """Materialize one or more DataFrames concurrently."""
    dfs = list(dfs)
    return map_concurrently(
        dfs[0].sparkSession, lambda rows: materialize(rows, prefix), dfs
    )


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and return them with aggregate metrics collected in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(rows.observe(observation, *metric_columns), prefix),
        observation.get,
    )


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized within this block."""
    paths = []
    token = _tables_to_release.set(paths)
    try:
        yield
    finally:
        _tables_to_release.reset(token)
        _remove_tables(spark, paths)


@contextmanager
def keeping_last_table(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Like `releasing_tables`, but retain a pipeline's final table unless a step fails.

    Yields a callback to run after each step, which deletes all but the block's latest table.
    """
    with releasing_tables(spark):
        paths = _tables_to_release.get()

        def release_previous_tables() -> None:
            _remove_tables(spark, paths[:-1])
            del paths[:-1]

        yield release_previous_tables
        retained_paths = [paths.pop()] if paths else []
    _tables_to_release.get([]).extend(retained_paths)


def _remove_tables(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in paths:
        parent, _, name = path.rpartition("/")
        Folder(spark, parent).remove(name)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a temporary folder for local mode that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
