"""Versioned output directories with atomic multi-table commits.

    <folder>/v000002-9f3c1a7e/<table>/   data files written by one run
    <folder>/_versions/000002.json       manifest for version 2

Each run writes to its own directory and then commits a small manifest. Readers use the latest
manifest, so they never see partial writes or stale files, and a failed run has no visible effect.
Earlier versions are never overwritten or deleted; `Store.unused_folders` lists the directories a
retention job can remove. A store supports only one writer at a time.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.session import map_concurrently
from tillbook.sources.folders import Folder

VERSIONS = "_versions"
BUNDLE = 16
# zstd compresses ids and names much better than Spark's default, snappy.
CODEC = "zstd"
OUTPUT_NAME = re.compile(r"[A-Za-z0-9][\w-]*")


def validate_output_name(name: str) -> str:
    """Validate an output name to prevent path traversal, and return it."""
    if not OUTPUT_NAME.fullmatch(name):
        raise ValueError(
            f"Output names take letters, digits, '_' and '-', unlike {name!r}."
        )
    return name


class Version:
    """A snapshot of a store: its tables, plus metadata (`notes`) saved for the job's next run."""

    def __init__(
        self, spark: SparkSession, root: Folder, number: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.number = number
        self.notes = notes
        self._root = root
        self._tables = tables

    @property
    def names(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first."""
        return [f"{self._root.path}/{part}" for part in self._entry(name)["parts"]]

    def schema(self, name: str) -> StructType:
        """Return the schema a table was written with."""
        return StructType.fromJson(self._entry(name)["schema"])

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a Parquet table.

        If the table does not exist and `like` is given, return an empty DataFrame with its schema.
        """
        if like is not None and name not in self._tables:
            return like.limit(0)
        return self.spark.read.schema(self.schema(name)).parquet(*self.paths(name))

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise KeyError(f"No table {name} has been published in {self._root.path}.")
        return self._tables[name]


class Draft(Version):
    """The next, uncommitted version of a store. Reads include its own pending writes."""

    def __init__(self, base: Version, keep_tables: bool):
        tables, notes = (
            (dict(base._tables), dict(base.notes)) if keep_tables else ({}, {})
        )
        super().__init__(base.spark, base._root, base.number + 1, tables, notes)
        self.path = self._root.path
        self._run = f"v{self.number:06d}-{uuid4().hex[:8]}"
        self._folders_made = Counter()

    @contextmanager
    def publish(self) -> Iterator["Draft"]:
        """Mirror `Store.publish` without committing, so several jobs can share an atomic commit."""
        yield self

    def reserve(self, name: str, schema: StructType) -> str:
        """Register a table that the caller will write, and return its output path."""
        parts = [self._new_part(name)]
        self._tables[name] = {"schema": schema.jsonValue(), "parts": parts, "writes": 1}
        return self.paths(name)[0]

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite a table with `df` and return the number of rows written."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(self.reserve(name, df.schema), compression=CODEC)
        return observation.get["rows"]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return their row counts."""
        counts = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, counts, strict=True))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the new rows, read back from storage."""
        write_count = self._tables[name]["writes"] if name in self._tables else 0
        existing_parts = self._bundled_parts(name, write_count) if write_count else []
        df.write.parquet(self.reserve(name, df.schema), compression=CODEC)
        appended_df = self.read(name)
        parts = [*existing_parts, *self._tables[name]["parts"]]
        self._tables[name] |= {"parts": parts, "writes": write_count + 1}
        return appended_df

    def _bundled_parts(self, name: str, write_count: int) -> list[str]:
        """Run tiered compaction if it is due, and return the table's parts.

        Every `BUNDLE` parts in a tier are merged into one, so a streaming table's directory count
        grows only logarithmically with the number of batches.
        """
        parts = self._tables[name]["parts"]
        num_to_compact = 1
        while write_count % BUNDLE == 0:
            num_to_compact = num_to_compact + BUNDLE - 1
            write_count = write_count // BUNDLE
        if num_to_compact == 1:
            return parts
        compacted_part = self._new_part(name)
        df = self.spark.read.schema(self.schema(name)).parquet(
            *self.paths(name)[-num_to_compact:]
        )
        df.write.parquet(f"{self._root.path}/{compacted_part}", compression=CODEC)
        return [*parts[:-num_to_compact], compacted_part]

    def _new_part(self, name: str) -> str:
        part_index = self._folders_made[validate_output_name(name)]
        self._folders_made[name] += 1
        return (
            f"{self._run}/{name}.{part_index}" if part_index else f"{self._run}/{name}"
        )

    def _commit(self) -> None:
        temp_path = f"{self._run}/_version.json"
        self._root.write_text(
            temp_path, json.dumps({"tables": self._tables, "notes": self.notes})
        )
        self._root.rename(temp_path, _version_file(self.number))


class Store:
    """A versioned output directory. See the module docstring for its layout and guarantees."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = Folder(spark, folder)
        self.path = self._root.path

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        number = self._newest_number()
        if not number:
            return Version(self.spark, self._root, 0, {}, {})
        manifest = json.loads(self._root.read_text(_version_file(number)))
        return Version(
            self.spark, self._root, number, manifest["tables"], manifest["notes"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the latest version."""
        return self.latest().read(name)

    @contextmanager
    def publish(self, keep_tables: bool = True) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it only if the block succeeds.

        Tables that the block does not write are carried over. Disable `keep_tables` only when
        initializing a new database, which invalidates the old one's receipts and reports.
        """
        draft = Draft(self.latest(), keep_tables)
        yield draft
        draft._commit()

    def unused_folders(self) -> list[str]:
        """List directories of past runs, including failed ones, unused by the latest version."""
        latest = self.latest()
        used_runs = {
            path.split("/")[-2] for name in latest.names for path in latest.paths(name)
        }
        return [
            f"{self._root.path}/{run}"
            for run in self._root.names("v[0-9]*-*")
            if run not in used_runs and int(run[1:].partition("-")[0]) <= latest.number
        ]

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so a few existence checks avoid a full directory listing.
        """
        latest, step = 0, 1
        while step:
            if self._root.exists(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _version_file(number: int) -> str:
    return f"{VERSIONS}/{number:06d}.json"
