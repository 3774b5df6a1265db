"""Declarative mart definitions. Built-in and custom marts share the same execution path."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from dataclasses import field as dataclass_field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremarts.codes import Codes
from hiremarts.marts.query_text import run_sql_query
from hiremarts.names import validate_identifier
from hiremarts.operators.conform import Field, conform, schema_of
from hiremarts.operators.joins import join_dimension
from hiremarts.operators.keyed import merge_by_key
from hiremarts.sinks import AbsentTableError, KeyedTable, Warehouse
from hiremarts.sources import Need, Source, SourceLike, open_source
from hiremarts.sources.schemas import SCHEMAS

Query = Callable[[SparkSession, Source], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A denormalized reporting table whose primary key is the ``anchor`` column.

    ``keys`` returns a single column of keys to refresh. Each query in ``extracts`` returns the key and a
    subset of ``fields``; later extracts overwrite the columns they provide. Duplicate keys within an extract
    resolve to the last row by the ``order`` columns. Each query is a function or a Spark SQL string.

    Queries can read the applicant-tracking tables and any others whose schemas are declared in ``tables``, such as
    ``{"visit": "app_id bigint, visited_on date"}``. ``needs`` defines the filters to push down to a relational source.

    Set ``premerged`` if there is one extract and it already has at most one row per eligible key and no
    other rows. That saves a shuffle and a join.
    """

    name: str
    anchor: str
    fields: Sequence[Field]
    keys: Query | str
    extracts: Sequence[Query | str]
    order: Sequence[str] = ()
    premerged: bool = False
    tables: Mapping[str, StructType | str] = dataclass_field(
        default_factory=dict, hash=False
    )
    needs: Callable[[Codes], Mapping[str, Need]] | None = None

    def __post_init__(self):
        validate_identifier(self.name, "mart")
        if redeclared := [
            name
            for name in self.tables
            if validate_identifier(name, "table") in SCHEMAS
        ]:
            raise ValueError(
                f"Mart {self.name} declares the built-in tables {redeclared} anew"
            )
        column_names = [
            validate_identifier(field.name, "column") for field in self.fields
        ]
        if len(set(column_names)) < len(column_names):
            raise ValueError(f"Mart {self.name} declares a column twice")
        if self.anchor not in column_names:
            raise ValueError(
                f"The anchor {self.anchor!r} of mart {self.name} is not a declared column"
            )
        if not self.extracts or (self.premerged and len(self.extracts) > 1):
            raise ValueError(
                f"Mart {self.name} needs at least one extract, and exactly one if it is premerged"
            )

    @property
    def schema(self) -> StructType:
        return schema_of(self.fields)

    def fetch(self, spark: SparkSession, source: SourceLike) -> Source:
        """Prepare the source for a refresh. Relational sources fetch the required data once; others are unchanged."""
        tables = open_source(spark, source)
        return tables.fetching(self.needs(tables.codes)) if self.needs else tables

    def eligible_keys(self, spark: SparkSession, source: SourceLike) -> DataFrame:
        """Run the key query and rename its column to the mart's primary key."""
        return self._run(self.keys, spark, open_source(spark, source)).toDF(self.anchor)

    def merged(
        self, spark: SparkSession, source: SourceLike, *extra_keys: str
    ) -> DataFrame:
        """Merge the extracts into one row per eligible key and ``extra_keys`` combination, before defaults and casts."""
        tables = open_source(spark, source)
        extracts = [self._run(extract, spark, tables) for extract in self.extracts]
        if self.premerged:
            return extracts[0]
        # Cast the key first so that different representations of the same value cannot produce duplicate rows.
        key_field = next(field for field in self.fields if field.name == self.anchor)
        normalized = [
            extract.withColumn(self.anchor, key_field.converted(extract.schema))
            for extract in extracts
        ]
        merged = merge_by_key(normalized, [*extra_keys, self.anchor], self.order)
        return merged.join(self.eligible_keys(spark, tables), self.anchor, "left_semi")

    def build(
        self, spark: SparkSession, source: SourceLike, *extra_columns: str
    ) -> DataFrame:
        """Build the rows a refresh would load, prepending any ``extra_columns`` from the extracts."""
        return conform(self.merged(spark, source), self.fields, keep=extra_columns).rows

    def rows(
        self, spark: SparkSession, source: SourceLike, *opening_columns: str
    ) -> DataFrame:
        """Return the mart for reporting, using the source's stored copy if available and building it otherwise.

        The four core marts can include columns from each row's opening, such as ``tenant``.
        """
        tables = open_source(spark, source)
        if self.name not in tables.stored_marts:
            return self.build(spark, tables, *opening_columns)
        stored = tables.stored_marts[self.name]
        if missing_columns := [
            name for name in opening_columns if name not in stored.columns
        ]:
            openings = tables["opening"].select(
                F.col("opening_id").alias("rid"), *missing_columns
            )
            stored = join_dimension(stored, openings, "rid", spread_by=self.anchor)
        return stored.select(*opening_columns, *self.schema.names)

    def table(self, warehouse: Warehouse, schema: str) -> KeyedTable:
        """Return the mart's table in the given warehouse schema."""
        return warehouse.table(
            validate_identifier(schema, "target"), self.name, self.schema, [self.anchor]
        )

    def stored(self, warehouse: Warehouse, schema: str) -> DataFrame:
        """Read the stored mart. Raises AbsentTableError if it was never loaded into ``schema``."""
        table = self.table(warehouse, schema)
        if not table.exists():
            raise AbsentTableError(
                f"The mart {self.name} is not stored in the schema {schema}"
            )
        return table.read()

    def _run(
        self, query: Query | str, spark: SparkSession, source: Source
    ) -> DataFrame:
        schemas = {
            name: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for name, schema in self.tables.items()
        }
        tables = source.declaring(schemas) if schemas else source
        return (
            run_sql_query(spark, tables, query)
            if isinstance(query, str)
            else query(spark, tables)
        )
