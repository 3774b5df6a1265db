"""Source tables in Parquet. Each table is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.codes import Codes
from hiremarts.names import is_safe_name, validate_identifier
from hiremarts.operators.joins import join_dimension, row_position
from hiremarts.session import create_small_dataframe, run_concurrently
from hiremarts.sources.schemas import (
    COMMON_TABLES,
    PARENT_LINKS,
    SHARED_OPENING_SCHEMA,
    get_declared_schema,
    require_columns,
)
from hiremarts.sources.source import Source, SourceLike, select_parent_keys
from hiremarts.storage import StoragePath

# Reading a footer triggers a Spark job, so cache each table's column names with its modification time.
_footer_cache: dict[str, tuple[int, list[str]]] = {}


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    return source if isinstance(source, Source) else SharedFolder(spark, source)


def table_path(folder: StoragePath, table: str) -> StoragePath:
    return folder / f"{validate_identifier(table, 'table')}.parquet"


def read_with_schema(schema: StructType, *paths: StoragePath) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns raise an error instead of being filled with nulls."""
    spark = paths[0].spark
    columns_per_path = (
        run_concurrently(spark, _read_column_names, paths)
        if len(paths) > 1
        else [_read_column_names(paths[0])]
    )
    for path, columns in zip(paths, columns_per_path):
        require_columns(str(path), schema, columns)
    return spark.read.schema(schema).parquet(*map(str, paths))


def _read_column_names(path: StoragePath) -> list[str]:
    if not path.exists():
        raise FileNotFoundError(f"There is no table at {path}")
    cached_modified_at, columns = _footer_cache.get(str(path), (None, []))
    if cached_modified_at != (modified_at := path.modified_at()):
        columns = path.spark.read.parquet(str(path)).columns
        _footer_cache[str(path)] = modified_at, columns
    return columns


class SharedFolder(Source):
    """A single folder of multi-tenant tables, where ``opening.tenant`` identifies the tenant."""

    def __init__(self, spark: SparkSession, folder: str, codes: Codes = Codes()):
        super().__init__(codes)
        self.folder = StoragePath(spark, folder)

    def source(self, tenant: str) -> Source:
        """Return a source filtered to this tenant's openings and their child rows."""
        return _TenantFilteredSource(self, validate_identifier(tenant, "tenant"))

    def _read(self, name: str) -> DataFrame:
        schema = SHARED_OPENING_SCHEMA if name == "opening" else self.schema_of(name)
        return read_with_schema(schema, table_path(self.folder, name))

    def _is_stored(self, name: str) -> bool:
        return table_path(self.folder, name).exists()


class TenantFolders:
    """One folder per tenant, ``<root>/<tenant>/``. Lookup and employee tables may be stored in the root instead."""

    def __init__(self, spark: SparkSession, root: str, codes: Codes = Codes()):
        self.root = StoragePath(spark, root)
        self.codes = codes

    def tenants(self) -> list[str]:
        return [name for name in self.root.child_names() if is_safe_name(name)]

    def source(self, tenant: str) -> Source:
        return _TenantFolderSource(
            self.root, validate_identifier(tenant, "tenant"), self.codes
        )

    def read_all(self, table: str) -> DataFrame:
        """Read a table for all tenants in one scan, with a leading ``tenant`` column derived from the file path."""
        schema = get_declared_schema(table)
        paths = [table_path(self.root / tenant, table) for tenant in self.tenants()]
        if not paths:
            return create_small_dataframe(self.root.spark, [], schema).select(
                F.lit("").alias("tenant"), "*"
            )
        tenant = F.regexp_extract(
            F.col("_metadata.file_path"), rf".*/([^/]+)/{table}\.parquet(/|$)", 1
        )
        return read_with_schema(schema, *paths).select(
            tenant.alias("tenant"), *schema.names
        )


class _TenantFilteredSource(Source):
    def __init__(self, shared: Source, tenant: str):
        super().__init__(shared.codes)
        self.shared = shared
        self.tenant = tenant

    def _read(self, name: str) -> DataFrame:
        if name == "opening":
            return self.shared[name].filter(F.col("tenant") == self.tenant)
        if name in self.own_schemas:
            if "tenant" not in self.own_schemas[name].names:
                raise ValueError(
                    f"The shared table {name} needs a tenant column to tell whose its rows are"
                )
            return self.shared.declaring(self.own_schemas)[name].filter(
                F.col("tenant") == self.tenant
            )
        if name not in PARENT_LINKS:
            return self.shared[name]
        parent, join_key = PARENT_LINKS[name]
        df = self.shared[name]
        parent_keys = select_parent_keys(name, self[parent])
        return join_dimension(
            df, parent_keys, join_key, spread_by=row_position(df), how="left_semi"
        ).select(*df.columns)

    def _is_stored(self, name: str) -> bool:
        return name in self.shared


class _TenantFolderSource(Source):
    def __init__(self, root: StoragePath, tenant: str, codes: Codes):
        super().__init__(codes)
        self.root = root
        self.tenant = tenant

    def _path(self, name: str) -> StoragePath:
        tenant_path = table_path(self.root / self.tenant, name)
        return (
            table_path(self.root, name)
            if name in COMMON_TABLES and not tenant_path.exists()
            else tenant_path
        )

    def _read(self, name: str) -> DataFrame:
        df = read_with_schema(self.schema_of(name), self._path(name))
        return df.withColumn("tenant", F.lit(self.tenant)) if name == "opening" else df

    def _is_stored(self, name: str) -> bool:
        return self._path(name).exists()
