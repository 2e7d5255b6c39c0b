"""Replay static tables through a streaming job for backfills and testing."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from tillbook.session import map_concurrently
from tillbook.sources.folders import Folder
from tillbook.sources.schemas import Table
from tillbook.sources.shop import Shop
from tillbook.sources.store import CODEC
from tillbook.streaming.runner import Inbox

MIN_ROWS_PER_READER = 50_000
MAX_ROWS_PER_FILE = 50_000_000
BATCH_MANIFEST = "_deliveries.json"


def replay(
    shop: Shop,
    tables: Sequence[Table],
    path: str,
    job: Callable[[Inbox], None],
    num_batches: int = 3,
) -> None:
    """Replay all rows of the tables, unchanged, into the inbox at `path` in several batches.

    The job runs once on the first batch and is restarted for the rest. Replaying into the same
    directory again delivers only the remaining files.
    """
    table_dfs = {table.name: shop.raw(table) for table in tables}
    spark = table_dfs[tables[0].name].sparkSession
    folder = Folder(spark, path)
    if not folder.exists(BATCH_MANIFEST):
        _stage_batch_files(folder, table_dfs, num_batches)
    manifest = json.loads(folder.read_text(BATCH_MANIFEST))

    first_batch_size = max(1, manifest["files"] // num_batches)
    files_per_batch = max(
        first_batch_size,
        math.ceil((manifest["files"] - first_batch_size) / max(1, num_batches - 1)),
    )
    for file_limit in (first_batch_size, None):
        for table in table_dfs:
            for name in folder.names(f"{manifest['outbox']}/{table}/part-*")[
                :file_limit
            ]:
                folder.rename(f"{manifest['outbox']}/{table}/{name}", f"{table}/{name}")
        job(Inbox(spark, folder.path, files_per_batch))


def _stage_batch_files(
    folder: Folder, tables: Mapping[str, DataFrame], num_batches: int
) -> None:
    """Split the tables into staging files without a shuffle, then write the manifest."""
    staging_dir = f"outbox-{uuid4().hex[:8]}"
    parallelism = folder.spark.sparkContext.defaultParallelism

    def stage_table(table: str) -> int:
        rows_per_batch = max(1, math.ceil(tables[table].count() / num_batches))
        num_readers = min(parallelism, math.ceil(rows_per_batch / MIN_ROWS_PER_READER))
        rows_per_file = min(MAX_ROWS_PER_FILE, math.ceil(rows_per_batch / num_readers))
        writer = tables[table].write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{folder.path}/{staging_dir}/{table}", compression=CODEC)
        return len(folder.names(f"{staging_dir}/{table}/part-*"))

    manifest = {
        "outbox": staging_dir,
        "files": max(map_concurrently(folder.spark, stage_table, tables)),
    }
    folder.write_text(f"{staging_dir}/{BATCH_MANIFEST}", json.dumps(manifest))
    folder.rename(f"{staging_dir}/{BATCH_MANIFEST}", BATCH_MANIFEST)
