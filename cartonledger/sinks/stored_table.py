"""Parquet tables with atomic commits."""

import posixpath
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from cartonledger.scaling.joins import broadcast_if_small
from cartonledger.scaling.task_size import tune_partition_sizes
from cartonledger.storage import find, get_folder_size, make_folder

# An append triggers compaction from FEW_COMMITS on if the table has doubled in size, and always from MANY_COMMITS on.
FEW_COMMITS, MANY_COMMITS = 16, 512

_COMMIT_MARKER = "_committed"
_TOMBSTONE_PREFIX = "_hides-"

MergeFunction = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """Commit metadata, as encoded in the commit's folder path. ``mode`` is ``append`` or ``replace``."""

    generation: str
    number: str
    label: str
    mode: str
    attempt: str

    @property
    def folder(self) -> str:
        return f"{self.generation}/commit={'.'.join(self[1:])}"


class StoredTable:
    """A single-writer table stored as a sequence of commits.

    Each commit is a regular Parquet write to a new folder and becomes visible only once its commit marker exists. A job
    that fails midway therefore leaves the table unchanged, and a restarted job can tell from the commit labels which
    micro-batches are already committed. A full snapshot starts a new generation, and only the latest generation is ever
    listed. Files are never overwritten or deleted.

    Args:
        schema: The table schema, as a DDL string.
        partition: The partition column, or an integer SQL expression. Rows are overwritten per partition; by default,
            the whole table is overwritten.
        fold: Merges rows across commits (merge-on-read), so that an update only needs to append the changed rows. It is
            applied on read and during compaction. Its input includes a ``commit`` column that sorts in write order.
            For a large table, the session's partition sizes are first tuned by :func:`tune_partition_sizes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str | None = None,
        fold: MergeFunction | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = [field.split(" ")[0] for field in schema.split(", ")]
        self._partition = partition
        self._key = partition if partition in self.columns else "part"
        self._fold = fold

    def labels(self) -> list[str]:
        """Return the commit labels of the latest generation, oldest first."""
        return [commit.label for commit in _list_commits(self.spark, self.path)]

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {
            partition
            for (partition,) in rows.selectExpr(f"string({self._partition})")
            .distinct()
            .collect()
        }

    def read(
        self, partitions: Collection[str] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later commits do not affect the result.

        Args:
            only: Filter the table with a semi join on all columns of this DataFrame, which is evaluated twice.
        """
        return self._scan(partitions, only).select(*self.columns)

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial rows, unless the table already has a commit."""
        if not self.labels():
            self._commit(rows, "opening", "replace")

    def append(
        self, rows: DataFrame, label: str, replacing: Collection[str] = ()
    ) -> None:
        """Append ``rows`` idempotently, skipping the write if a commit with this label already exists.

        Args:
            replacing: Partitions whose existing rows are removed in the same commit.
        """
        commits = _list_commits(self.spark, self.path)
        if all(commit.label != label for commit in commits):
            if self._is_fragmented(commits):
                self.compact()
            self._commit(rows, label, "append", replacing)

    def replace(
        self, rows: DataFrame, label: str, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, as well as ``partitions``, which may end up empty."""
        self._commit(rows, label, "replace", partitions, whole=self._partition is None)

    def compact(self) -> None:
        """Rewrite the table as a single commit under the latest label, making all earlier commits obsolete."""
        if labels := self.labels():
            self._commit(
                self._scan().drop("generation", "commit"),
                labels[-1],
                "replace",
                whole=True,
            )

    def unused_commits(self) -> list[str]:
        """List obsolete commit folders. They are safe to delete while no job is using the table."""
        commits = _list_commits(self.spark, self.path)
        live_folders = {
            folder for folders in self._live_folders().values() for folder in folders
        }
        # A commit with no live rows may still hold tombstones for an earlier one, so only the oldest can be removed.
        while len(commits) > 1 and not any(
            folder.startswith(commits[0].folder) for folder in live_folders
        ):
            commits.pop(0)
        folders = (
            "/".join(segments)
            for segments in find(self.spark, self.path, "generation=*/commit=*")
        )
        return [
            f"{self.path}/{name}"
            for name in folders
            if all(name != commit.folder for commit in commits)
        ]

    def _scan(
        self, partitions: Collection[str] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        live_folders = self._live_folders()
        selected = [
            folders
            for partition, folders in live_folders.items()
            if partitions is None or partition in partitions
        ]
        paths = [f"{self.path}/{folder}" for folders in selected for folder in folders]
        has_derived_key = self._partition not in (None, *self.columns)
        reader = self.spark.read.schema(
            f"{self.schema}, part BIGINT" if has_derived_key else self.schema
        )
        df = (reader.option("basePath", self.path) if paths else reader).parquet(*paths)
        if only is not None and paths:
            df = df.join(broadcast_if_small(only), only.columns, "left_semi")
        if not self._fold or len(paths) == len(selected):
            return df
        generation = selected[0][0].split("/")[0]
        tune_partition_sizes(
            self.spark, get_folder_size(self.spark, f"{self.path}/{generation}")
        )
        return self._fold(df)

    def _live_folders(self) -> dict[str, list[str]]:
        commits = _list_commits(self.spark, self.path)
        if self._partition is None or not commits:
            return {"": [commit.folder for commit in commits]} if commits else {}
        mode_by_folder = {commit.folder: commit.mode for commit in commits}
        generation = commits[0].generation
        folders_by_partition: dict[str, list[str]] = {}
        for commit, name in find(
            self.spark, f"{self.path}/{generation}", f"commit=*/*{self._key}[=~]*"
        ):
            if mode := mode_by_folder.get(f"{generation}/{commit}"):
                partition = unquote(
                    name.removeprefix(_TOMBSTONE_PREFIX)[len(self._key) + 1 :]
                )
                if mode == "replace" or name.startswith(_TOMBSTONE_PREFIX):
                    folders_by_partition.pop(partition, None)
                if not name.startswith(_TOMBSTONE_PREFIX):
                    folders_by_partition.setdefault(partition, []).append(
                        f"{generation}/{commit}/{name}"
                    )
        return folders_by_partition

    def _is_fragmented(self, commits: list[_Commit]) -> bool:
        if not FEW_COMMITS <= len(commits) < MANY_COMMITS:
            return len(commits) >= MANY_COMMITS
        first_commit_path = f"{self.path}/{commits[0].folder}"
        generation_path = f"{self.path}/{commits[0].generation}"
        return get_folder_size(self.spark, generation_path) >= 2 * get_folder_size(
            self.spark, first_commit_path
        )

    def _commit(
        self,
        rows: DataFrame,
        label: str,
        mode: str,
        tombstones: Collection[str] = (),
        whole: bool = False,
    ) -> None:
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label may hold only letters, digits and hyphens, unlike {label!r}"
            )
        commits = _list_commits(self.spark, self.path)
        number = f"{int(commits[-1].number) + 1 if commits else 1:010d}"
        generation = (
            commits[-1].generation if commits and not whole else f"generation={number}"
        )
        folder = f"{self.path}/{_Commit(generation, number, label, mode, uuid.uuid4().hex[:12]).folder}"
        if self._partition is None:
            rows.write.parquet(folder)
        else:
            # Rebalance to get well-sized files: large partitions are split across tasks and small ones are coalesced.
            rebalanced_df = rows.withColumn(self._key, expr(self._partition)).hint(
                "rebalance", self._key
            )
            rebalanced_df.write.partitionBy(self._key).parquet(folder)
        for partition, paths in self._live_folders().items() if tombstones else ():
            if partition in tombstones:
                make_folder(
                    self.spark,
                    f"{folder}/{_TOMBSTONE_PREFIX}{posixpath.basename(paths[0]).replace('=', '~', 1)}",
                )
        make_folder(self.spark, f"{folder}/{_COMMIT_MARKER}")


def keep_latest_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that deduplicates by ``keys``, keeping the row from the latest commit."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct("*"), "commit").alias("row"))
            .select("row.*")
        )

    return deduplicate


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` in a new commit, and return the data read back from storage."""
    table = StoredTable(rows.sparkSession, path, ", ".join(map(" ".join, rows.dtypes)))
    table.replace(rows, "run")
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot that :func:`publish` wrote to ``path``."""
    if not (commits := _list_commits(spark, path)):
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return spark.read.parquet(f"{path}/{commits[-1].folder}")


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """List the completed commits of the latest generation that has any."""
    for (generation,) in reversed(find(spark, path, "generation=*")):
        if markers := find(spark, f"{path}/{generation}", f"commit=*/{_COMMIT_MARKER}"):
            return [
                _Commit(generation, *name.removeprefix("commit=").split("."))
                for name, _ in markers
            ]
    return []
