"""Versioned output directories that support overwrite, append and upsert without deleting files.

Each write goes to a new subdirectory and becomes visible once its name is recorded under
``_commits``. Failed writes are therefore never visible, readers of the previous version are
unaffected, and micro-batch replays are idempotent. Old subdirectories can still contain live rows,
so never expire them by age: only those returned by ``superseded`` are safe to delete.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tabsmith.functions import sql
from tabsmith.sources.storage import list_dir, write_json

# An upsert compacts the table once a read would have to merge this many commits.
COMPACT_AFTER = 16
_KEY_PROPERTY = "tabsmith.key"


class Commit(NamedTuple):
    """A completed write. A full snapshot (``whole``) supersedes all earlier commits."""

    number: int
    whole: bool
    folder: str


class VersionedFolder:
    """A directory whose content is its latest full snapshot plus any later incremental commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def commit(
        self,
        write_fn: Callable[[str], None],
        commit_number: int | None = None,
        whole: bool = True,
    ) -> str:
        """Call ``write_fn`` to populate a new subdirectory, commit it, and return its path.

        Reusing a ``commit_number`` replaces the earlier commit with that number.
        """
        if commit_number is None:
            commit_number = (
                max((commit.number for commit in self.commits()), default=-1) + 1
            )
        commit_type = "whole" if whole else "part"
        name = f"{commit_number:010d}-{time.time_ns()}-{uuid.uuid4().hex[:8]}-{commit_type}"
        write_fn(f"{self.path}/{name}")
        write_json(self.spark, f"{self.path}/_commits/{name}", {})
        return f"{self.path}/{name}"

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active commits, optionally as of just before commit number ``before``."""
        active_commits: dict[int, Commit] = {}
        for name in list_dir(self.spark, f"{self.path}/_commits"):
            commit = Commit(
                int(name.split("-")[0]), name.endswith("whole"), f"{self.path}/{name}"
            )
            if before is not None and commit.number >= before:
                break
            if commit.whole:
                active_commits.clear()
            active_commits[commit.number] = commit
        return list(active_commits.values())

    def superseded(self) -> list[str]:
        """Return the committed subdirectories no longer needed by readers or restarted streams."""
        active_commits = self.commits()
        # The last micro-batch may be replayed, so also retain the version that preceded it.
        retained_commits = {
            *active_commits,
            *(self.commits(before=active_commits[-1].number) if active_commits else ()),
        }
        committed_names = set(list_dir(self.spark, f"{self.path}/_commits"))
        committed_dirs = (
            f"{self.path}/{name}"
            for name in list_dir(self.spark, self.path)
            if name in committed_names
        )
        return sorted(
            set(committed_dirs) - {commit.folder for commit in retained_commits}
        )

    def latest(self) -> str | None:
        """Return the subdirectory of the latest commit, or None if there are no commits."""
        commits = self.commits()
        return commits[-1].folder if commits else None


class Table(VersionedFolder):
    """A versioned Parquet table."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the new version."""
        return self.spark.read.schema(rows.schema).parquet(
            self.commit(rows.write.parquet)
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as an incremental commit."""
        self.commit(rows.write.parquet, batch_id, whole=False)

    def upsert(self, rows: DataFrame, batch_id: int, key: Sequence[str]) -> None:
        """Upsert a micro-batch, which must contain at most one row per key.

        Only the new rows are written unless compaction is due. The key columns are tagged in the
        schema metadata so that ``read`` can merge on them.
        """
        key_columns = {
            name: col(sql.name(name)).alias(name, metadata={_KEY_PROPERTY: True})
            for name in key
        }
        rows = rows.select(
            *(key_columns.get(name, sql.name(name)) for name in rows.columns)
        )
        previous_commits = self.commits(before=batch_id)
        if len(previous_commits) < COMPACT_AFTER:
            self.append(rows, batch_id)
            return
        existing_dfs = [
            self.spark.read.schema(rows.schema).parquet(commit.folder)
            for commit in previous_commits
        ]
        self.commit(
            _get_latest_per_key([*existing_dfs, rows], key).write.parquet, batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before micro-batch ``before``."""
        commit_dirs = [commit.folder for commit in self.commits(before)]
        if not commit_dirs:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = self.spark.read.parquet(commit_dirs[-1]).schema
        key = [
            field.name for field in schema if field.metadata.pop(_KEY_PROPERTY, False)
        ]
        reader = self.spark.read.schema(schema)
        if key and len(commit_dirs) > 1:
            return _get_latest_per_key(
                [reader.parquet(commit_dir) for commit_dir in commit_dirs], key
            )
        return reader.parquet(*commit_dirs)


def _get_latest_per_key(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    indexed_layers = (
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    )
    latest_first_window = Window.partitionBy(*sql.names(key)).orderBy(desc("_layer"))
    return (
        reduce(DataFrame.unionByName, indexed_layers)
        .withColumn("_layer", row_number().over(latest_first_window))
        .filter("_layer = 1")
        .drop("_layer")
    )
