"""Required lookups: foreign keys that must resolve for a row to be included in a mart.

A mart inner joins the lookups to drop unmatched rows. Its audit left joins the same list to report which one failed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremarts.operators.joins import join_dimension
from hiremarts.sources import Source


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose first column is a unique join key with the same name as the foreign key column.

    Set ``grows`` for tables that scale with data volume, as opposed to small code tables.
    """

    name: str
    table: DataFrame
    grows: bool = False


def status_lookup(tables: Source, name: str, join_key: str, label_col: str) -> Lookup:
    """Build a lookup that maps the status code in ``join_key`` to its name in ``label_col``."""
    return Lookup(name, tables.code_table("status").toDF(join_key, label_col))


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], base_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each lookup to ``df``. ``base_df`` is the table ``df`` derives from, with the primary key as its first column.

    With ``how="left"``, unmatched rows are kept and ``first_missing_lookup`` can identify which lookup failed.
    """
    for lookup in lookups:
        join_key = lookup.table.columns[0]
        lookup_df = (
            lookup.table
            if how == "inner"
            else lookup.table.withColumn(f"_has_{lookup.name}", F.lit(True))
        )
        if lookup.grows:
            df = join_dimension(
                df,
                lookup_df,
                join_key,
                spread_by=base_df.columns[0],
                how=how,
                keys_like=base_df,
            )
        else:
            df = df.join(lookup_df, join_key, how)
    return df


def first_missing_lookup(lookup_names: Sequence[str]) -> Column:
    """Return the name of a left-joined row's first unmatched lookup, or null if all of them matched."""
    return F.coalesce(
        *(F.when(F.isnull(f"_has_{name}"), name) for name in lookup_names)
    )
