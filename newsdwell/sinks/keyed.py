"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsdwell.operators.ordering import first_per_group
from newsdwell.sources import files

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


def _parse_folder_versions(folder: str) -> list[int]:
    """Return the folder's version and, for compacted changes, the first version they replace."""
    return [
        int(part) for part in folder.rpartition("/")[2].split("-") if part.isdigit()
    ]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus change folders.

    An upsert writes only its input rows to a new versioned folder, which becomes visible once
    committed. A job that fails midway therefore leaves the table unchanged, and since rows hold
    absolute values rather than increments, upserts are idempotent. DataFrames from :meth:`read`
    are pinned to the version at which they were created. Concurrent writers are not supported.

    Beyond ``max_folders``, the newest folders are compacted with preceding ones that are not much
    larger. A large snapshot is thus rewritten only once the changes reach a comparable size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_folders: int = 20,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._max_folders = max_folders

    def exists(self) -> bool:
        return bool(self._folders())

    def start_from(self, df: DataFrame) -> KeyedTable:
        """Initialize the table from ``df`` unless it already exists."""
        if not self.exists():
            self._commit(df, _SNAPSHOT)
        return self

    def read(self) -> DataFrame:
        folders = self._live_folders()
        snapshot = files.read_parquet_folders(self._spark, folders[:1], self._schema)
        if len(folders) <= 1:
            return snapshot
        changes = files.read_parquet_folders(self._spark, folders[1:], self._schema)
        return self._latest(folders[1:]).unionByName(
            snapshot.join(changes, self._keys, "left_anti")
        )

    def differing(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming rows whose key is new or whose values differ from the stored ones."""
        existing = self.read().select(
            *self._keys, F.struct(*incoming.columns).alias("_values")
        )
        candidates = incoming.withColumn("_values", F.struct(*incoming.columns))
        return candidates.join(existing, [*self._keys, "_values"], "left_anti").drop(
            "_values"
        )

    def upsert(
        self, changes: DataFrame, only_on_insert: Sequence[str] = ()
    ) -> DataFrame:
        """Insert or update rows by key, and return the rows written.

        Keys must be unique and non-null. Columns missing from ``changes`` keep their stored value, or
        are null in new rows. Columns in ``only_on_insert`` are taken from ``changes`` for new rows only.
        An empty upsert adds no folder to an existing table.
        """
        folders = self._live_folders()
        preserved_cols = [
            name
            for name in self._schema.names
            if name in only_on_insert or name not in changes.columns
        ]
        df = self._with_stored(changes, preserved_cols) if preserved_cols else changes
        committed_folder = self._commit(df, _CHANGES if folders else _SNAPSHOT)
        if committed_folder is None:
            return files.empty_dataframe(self._spark, self._schema)
        if len(folders) >= self._max_folders:
            self._merge_newest([*folders, committed_folder])
        return files.read_parquet_folders(self._spark, [committed_folder], self._schema)

    def superseded_folders(self) -> list[str]:
        """List the folders replaced by compaction, which a storage retention policy may expire."""
        live_folders = set(self._live_folders())
        return [folder for folder in self._folders() if folder not in live_folders]

    def _latest(self, folders: list[str]) -> DataFrame:
        changes = files.read_parquet_folders(self._spark, folders, self._schema)
        if len(folders) == 1:
            return changes
        changes = changes.withColumn("_file", F.col("_metadata.file_path"))
        return first_per_group(changes, self._keys, [F.desc("_file")]).drop("_file")

    def _merge_newest(self, folders: list[str]) -> None:
        sizes = [files.get_folder_size(self._spark, folder) for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            self._commit(self.read(), _SNAPSHOT)
        else:
            self._commit(
                self._latest(folders[start:]),
                f"from-{_parse_folder_versions(folders[start])[0]}-{_CHANGES}",
            )

    def _with_stored(self, changes: DataFrame, preserved_cols: list[str]) -> DataFrame:
        stored = F.col("_stored")

        def resolve(name: str) -> Column:
            if name not in changes.columns:
                return stored[name]
            return F.when(stored.isNull(), F.col(name)).otherwise(stored[name])

        existing = self.read().select(
            *self._keys, F.struct(*preserved_cols).alias("_stored")
        )
        return changes.join(existing, self._keys, "left").withColumns(
            {name: resolve(name) for name in preserved_cols}
        )

    def _folders(self) -> list[str]:
        return files.list_complete_folders(
            self._spark, f"{self._path}/*-{{{_SNAPSHOT},{_CHANGES}}}"
        )

    def _live_folders(self) -> list[str]:
        live = []
        for folder in self._folders():
            start_version = (
                0 if folder.endswith(_SNAPSHOT) else _parse_folder_versions(folder)[-1]
            )
            live = [
                *(
                    previous
                    for previous in live
                    if _parse_folder_versions(previous)[0] < start_version
                ),
                folder,
            ]
        return live

    def _commit(self, df: DataFrame, suffix: str) -> str | None:
        """Commit ``df`` as the next version and return its folder, or None for an empty change set."""
        versions = [_parse_folder_versions(folder)[0] for folder in self._folders()]
        folder = f"{self._path}/{max(versions, default=0) + 1:010d}-{suffix}"
        managed_folders = files.ManagedFolders(self._spark)
        managed_folders.create(folder)
        files.write_without_success_marker(df.select(*self._schema.names), folder)
        # Check the written files for emptiness to avoid recomputing the DataFrame.
        if (
            suffix == _CHANGES
            and files.read_parquet_folders(
                self._spark, [folder], self._schema
            ).isEmpty()
        ):
            managed_folders.remove(folder)
            return None
        files.mark_complete(self._spark, folder)
        return folder
