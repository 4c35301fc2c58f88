"""Parquet tables with atomic multi-table commits."""

import json
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicsieve.sources import paths
from topicsieve.sources.tables import create_empty_df, read_parquet


class TableSet:
    """A directory of tables, each the union of the Parquet paths listed in the latest manifest.

    A job writes new directories with ``stage`` and publishes them with ``commit``, which adds one
    small manifest file. A job that fails before committing leaves the tables unchanged, so it is
    safe to retry. Files are never modified or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.folders: dict[str, list[str]] = {}
        self.properties: dict = {}
        if manifests := paths.list_names(spark, f"{self.root}/manifests"):
            latest_manifest = json.loads(
                paths.read_text(spark, f"{self.root}/manifests/{manifests[-1]}")
            )
            self.version = latest_manifest["version"]
            self.folders = latest_manifest["folders"]
            self.properties = latest_manifest["properties"]

    def has(self, table: str) -> bool:
        return bool(self.folders.get(table))

    def read(self, table: str, schema: str, *, partitioned: bool = False) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame if it was never written."""
        return self._read(table, self.folders.get(table, []), schema, partitioned)

    def _read(
        self, table: str, data_paths: list[str], schema: str, partitioned: bool
    ) -> DataFrame:
        if not data_paths:
            return create_empty_df(self.spark, schema)
        options = {"basePath": f"{self.root}/{table}"} if partitioned else {}
        resolved_paths = map(self._resolve, data_paths)
        return read_parquet(self.spark, schema, *resolved_paths, **options).drop(
            "write"
        )

    def without(
        self,
        table: str,
        schema: str,
        delete_keys_df: DataFrame,
        *,
        partitioned: bool = False,
    ) -> tuple[list[str], DataFrame]:
        """Prepare a copy-on-write delete of the rows matching ``delete_keys_df`` on all its columns.

        Returns the unaffected paths and the remaining rows of the affected files. Stage those rows,
        then commit the unaffected and staged paths together with ``replace``.
        """
        data_paths, join_keys, affected_paths = (
            self.folders.get(table, []),
            delete_keys_df.columns,
            set(),
        )
        if data_paths:
            table_df = self.read(table, schema, partitioned=partitioned)
            matched_df = table_df.select(*join_keys, "_metadata.file_path").join(
                delete_keys_df, join_keys, "left_semi"
            )
            files_df = matched_df.select("file_path").distinct()
            affected_paths = {
                paths.from_uri(row.file_path) for row in files_df.collect()
            }
        affected_df = self._read(table, sorted(affected_paths), schema, partitioned)
        affected_paths |= {
            file[:i]
            for file in affected_paths
            for i, char in enumerate(file)
            if char == "/"
        }
        retained_paths = [
            path
            for data_path in data_paths
            for path in self._untouched(data_path, affected_paths)
        ]
        return retained_paths, affected_df.join(
            delete_keys_df, join_keys, "left_anti"
        ).select(*affected_df.columns)

    def _untouched(self, data_path: str, affected_paths: set[str]) -> list[str]:
        """Return the paths to retain, expanding an affected directory into its unaffected files."""
        qualified_path = paths.get_qualified_path(self.spark, self._resolve(data_path))
        if qualified_path not in affected_paths:
            return [data_path]
        return [
            data_path + file[len(qualified_path) :]
            for file in self._files(qualified_path)
            if file not in affected_paths
        ]

    def _files(self, path: str) -> list[str]:
        return paths.list_input_files(
            read_parquet(self.spark, "id int", path, recursiveFileLookup=True)
        )

    def unused_files(self) -> Iterator[str]:
        """Yield this set's own unreferenced data files. Delete them only while no job uses the set."""
        resolved_paths = [
            self._resolve(path)
            for data_paths in self.folders.values()
            for path in data_paths
        ]
        referenced_files = {
            file for path in resolved_paths for file in self._files(path)
        }
        for table in self.folders:
            for name in paths.list_names(self.spark, f"{self.root}/{table}"):
                if name.startswith("write="):
                    yield from sorted(
                        set(self._files(f"{self.root}/{table}/{name}"))
                        - referenced_files
                    )

    def read_staged(self, staged_dir: str, schema: StructType | str) -> DataFrame:
        """Read a directory returned by ``stage``."""
        return read_parquet(self.spark, schema, self._resolve(staged_dir))

    def _resolve(self, path: str) -> str:
        """Resolve a manifest path. Managed paths are root-relative so a set can be moved or copied."""
        return self.root + path[1:] if path.startswith("@/") else path

    def stage(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new directory that is not yet visible to readers, and return its path."""
        staged_dir = f"@/{table}/write={uuid.uuid4()}"
        df.write.parquet(self._resolve(staged_dir), partitionBy=partition_by)
        return staged_dir

    def extended(
        self, table: str, staged_dir: str, schema: str, merge_every: int = 32
    ) -> list[str]:
        """Return the table's directories plus ``staged_dir``, to be committed with ``replace``.

        Assumes the table gains one directory per commit. Tiered compaction merges every
        ``merge_every`` directories of similar age into one, so a long-running stream keeps few
        directories and rarely rewrites a row.
        """
        folders = [*self.folders.get(table, []), staged_dir]
        n_commits = self.version + 1
        while n_commits % merge_every == 0:
            recent_df = read_parquet(
                self.spark, schema, *map(self._resolve, folders[-merge_every:])
            )
            folders[-merge_every:] = [self.stage(table, recent_df)]
            n_commits //= merge_every
        return folders

    def commit(
        self,
        *,
        append: Mapping[str, str] | None = None,
        replace: Mapping[str, list[str]] | None = None,
        **properties,
    ) -> None:
        """Atomically append a directory to some tables, replace others and set properties."""
        folders = {**self.folders, **(replace or {})}
        for table, folder in (append or {}).items():
            folders[table] = [*folders.get(table, []), folder]
        version = self.version + 1
        properties = self.properties | properties
        manifest = {"version": version, "folders": folders, "properties": properties}
        temp_path = f"{self.root}/manifests/_draft-{uuid.uuid4().hex}"
        paths.write_text(self.spark, temp_path, json.dumps(manifest, indent=1))
        paths.rename(
            self.spark, temp_path, f"{self.root}/manifests/{version:010d}.json"
        )
        self.version, self.folders, self.properties = version, folders, properties
