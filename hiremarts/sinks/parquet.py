"""Keyed tables in plain Parquet.

Published files are immutable. An upsert writes the batch to a new folder and then commits a small
version file that lists the active folders, so readers always see a consistent snapshot.

A batch of about the table's size, such as a full refresh, is compacted with the existing rows it does not
replace into a single folder. A much smaller batch is stored as a delta that overrides older rows
(merge-on-read), so frequent small loads do not rewrite a large table. Each table supports only one
writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.names import validate_identifier
from hiremarts.operators.keyed import validate_keys_and_count, upsert_rows
from hiremarts.session import create_small_dataframe, run_concurrently
from hiremarts.sinks.target import AbsentTableError
from hiremarts.storage import OwnedPath, StoragePath, write_partitioned

# An older folder skips compaction only if it has at least this many times the rows of all newer folders.
# This keeps both the folder count and the rewrites per row logarithmic in the table's size.
_SIZE_STEP = 2


@dataclass(frozen=True)
class TableVersion:
    number: int = 0
    # Row counts by folder name, oldest first.
    folders: dict[str, int] = field(default_factory=dict)
    # Writer-defined metadata committed together with the rows, such as a stream offset.
    note: dict = field(default_factory=dict)


class ParquetTable:
    """A versioned, keyed table. Files are sorted by ``order``, if given, for data skipping on Parquet statistics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | StoragePath,
        columns: StructType,
        key: Sequence[str],
        order: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.columns = columns.toNullable()
        self.key = list(key)
        self.order = order

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def version(self) -> TableVersion:
        """Return the latest published version, or version 0 before the first load."""
        # Version numbers are contiguous, so use exponential search; a listing would grow with every load.
        number, stride = 0, 1
        while stride:
            if self._version_file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return (
            TableVersion(**json.loads(self._version_file(number).read_text()))
            if number
            else TableVersion()
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read a snapshot of the latest version. Later upserts do not change the returned DataFrame.

        ``key_filter`` is pushed down to each folder scan and must reference only key columns.
        """
        return self._overlay(list(self.version().folders), key_filter)

    def upsert(self, batch: DataFrame, note: Mapping | None = None) -> int:
        def write_batch(folder: OwnedPath) -> int:
            return sum(
                validate_keys_and_count(
                    self._append(batch.to(self.columns), folder), self.key
                ).values()
            )

        return self.upsert_files(write_batch, note)

    def delete(self, keys: DataFrame) -> None:
        """Publish a version without these keys. The rows remain in earlier versions; see ``unused_folders``."""
        current = self.version()
        existing_rows = self._overlay(list(current.folders))
        keys_to_delete = keys.select(*self.key)
        if existing_rows.join(keys_to_delete, self.key, "left_semi").isEmpty():
            return
        folder = self.path.new_child("rows")
        try:
            row_count = self._append(
                existing_rows.join(keys_to_delete, self.key, "left_anti"), folder
            ).count()
        except BaseException:
            folder.remove()
            raise
        self._publish(
            TableVersion(current.number + 1, {folder.name: row_count}, current.note)
        )

    def upsert_files(
        self, write_batch: Callable[[OwnedPath], int], note: Mapping | None = None
    ) -> int:
        """Upsert the rows that ``write_batch`` writes to a new folder. The callback must return the row count."""
        current = self.version()
        folder = self.path.new_child("rows")
        try:
            batch_row_count = write_batch(folder)
            folders = (
                self._take_over(current.folders, folder, batch_row_count)
                if batch_row_count
                else current.folders
            )
        except BaseException:
            folder.remove()
            raise
        if not batch_row_count:
            folder.remove()
        if batch_row_count or note or not current.number:
            self._publish(
                TableVersion(
                    current.number + 1, folders, {**current.note, **(note or {})}
                )
            )
        return batch_row_count

    def unused_folders(self) -> list[str]:
        """List the folders that the latest version does not reference, for a retention policy to expire."""
        active_folders = self.version().folders
        names = (
            name
            for name in self.path.child_names()
            if name.startswith("rows-") and name not in active_folders
        )
        return [str(self.path / name) for name in names]

    def _take_over(
        self, existing_folders: dict[str, int], folder: OwnedPath, batch_row_count: int
    ) -> dict[str, int]:
        """Compact older folders of comparable size into the new folder, dropping superseded rows."""
        retained_folders = dict(existing_folders)
        folders_to_compact = []
        row_count = batch_row_count
        for name, folder_row_count in reversed(existing_folders.items()):
            if folder_row_count >= _SIZE_STEP * row_count:
                break
            folders_to_compact.insert(0, name)
            row_count += retained_folders.pop(name)
        if folders_to_compact:
            unmatched_rows = self._overlay(folders_to_compact).join(
                self._scan(folder.name), self.key, "left_anti"
            )
            row_count = self._append(unmatched_rows, folder).count()
        return {**retained_folders, folder.name: row_count}

    def _append(self, df: DataFrame, folder: OwnedPath) -> DataFrame:
        """Append rows to a folder and return the folder's full contents."""
        projected = df.select(*self.columns.names)
        (projected.orderBy(*self.order) if self.order else projected).write.mode(
            "append"
        ).parquet(str(folder))
        return self._scan(folder.name)

    def _publish(self, version: TableVersion) -> None:
        self._version_file(version.number).create(json.dumps(asdict(version)))

    def _version_file(self, number: int) -> StoragePath:
        return self.path / "_versions" / f"{number:012d}.json"

    def _scan(self, folder_name: str) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(
            str(self.path / folder_name)
        )

    def _overlay(
        self, folder_names: list[str], key_filter: Column | None = None
    ) -> DataFrame:
        if not folder_names:
            return create_small_dataframe(self.spark, [], self.columns)
        layers = (
            df if key_filter is None else df.filter(key_filter)
            for df in map(self._scan, folder_names)
        )
        return reduce(
            lambda base, updates: upsert_rows(base, updates, self.key), layers
        )


class ParquetWarehouse:
    """Keyed tables at ``<root>/<schema>/<table>``."""

    def __init__(self, spark: SparkSession, root: str | StoragePath):
        self.spark = spark
        self.root = StoragePath(spark, root)

    def table(
        self,
        schema: str,
        name: str,
        columns: StructType,
        key: Sequence[str],
        order: Sequence[Column | str] = (),
    ) -> ParquetTable:
        path = (
            self.root
            / validate_identifier(schema, "schema")
            / validate_identifier(name, "table")
        )
        return ParquetTable(self.spark, path, columns, key, order)

    def upsert_by_schema(
        self,
        df: DataFrame,
        schema_column: str,
        schemas: Iterable[str],
        name: str,
        key: Sequence[str],
        on_published: Callable[[str, int], None],
    ) -> None:
        """Upsert each row into table ``name`` of the schema in ``schema_column``, using one partitioned write.

        The tables are then published independently. ``on_published`` is called with each schema and its row count.
        """
        columns = df.drop(schema_column).schema
        tables = {schema: self.table(schema, name, columns, key) for schema in schemas}
        staging = self.root.new_child("staging")

        def move_staged_partition(schema: str, folder: OwnedPath) -> int:
            if schema in row_counts:
                (staging / f"{schema_column}={schema}").move_to(folder)
            return row_counts.get(schema, 0)

        def publish(schema: str) -> None:
            on_published(
                schema,
                tables[schema].upsert_files(partial(move_staged_partition, schema)),
            )

        try:
            staged_rows = write_partitioned(df, schema_column, len(tables), staging)
            row_counts = validate_keys_and_count(staged_rows, key, by=schema_column)
            run_concurrently(self.spark, publish, tables)
        finally:
            staging.remove()

    def read_by_schema(
        self,
        schema_column: str,
        schemas: Sequence[str],
        name: str,
        columns: StructType,
        key: Sequence[str],
    ) -> DataFrame:
        """Read table ``name`` from multiple schemas, with the schema name as the first column.

        The query plan does not grow with the number of schemas. Raises ``AbsentTableError`` if any schema
        lacks the table, since its rows would otherwise be silently omitted.
        """
        tables = [self.table(schema, name, columns, key) for schema in schemas]
        if absent := [
            schema for schema, table in zip(schemas, tables) if not table.exists()
        ]:
            raise AbsentTableError(
                f"{self.root} has no table {name} in {len(absent)} schemas, such as {absent[0]}"
            )
        paths_per_table = (
            [str(table.path / folder) for folder in table.version().folders]
            for table in tables
        )
        schema_name = F.element_at(F.split("_metadata.file_path", "/"), -4).alias(
            schema_column
        )
        layers = [
            self.spark.read.schema(columns)
            .parquet(*filter(None, paths))
            .select(schema_name, *columns.names)
            for paths in zip_longest(*paths_per_table)
        ]
        if not layers:
            return create_small_dataframe(self.spark, [], columns).select(
                F.lit("").alias(schema_column), "*"
            )
        return reduce(
            lambda base, updates: upsert_rows(base, updates, [schema_column, *key]),
            layers,
        )
