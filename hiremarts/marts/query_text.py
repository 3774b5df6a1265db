"""Run key queries and extracts defined as Spark SQL strings."""

import re

from pyspark.sql import DataFrame, SparkSession

from hiremarts.names import validate_identifier
from hiremarts.sources import Source


def run_sql_query(spark: SparkSession, tables: Source, query: str) -> DataFrame:
    """Run a single SELECT, resolving every table name against ``tables``.

    Table references are extracted with Spark's parser and bound to the source. A table missing from the source
    raises an error, so the query cannot access the session's catalog, its views or other tenants' paths.
    """
    sql_text = query.strip().removesuffix(";")
    parsed_plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseQuery(sql_text)
        .treeString()
    )
    if "UnresolvedIdentifier" in parsed_plan:
        raise ValueError("A query must name its tables plainly")
    table_names = {
        name.lower()
        for name in re.findall(r"'UnresolvedRelation \[(.*)\], \[", parsed_plan)
    }
    cte_names = {
        name
        for names in re.findall(r"CTE \[(.*?)\]", parsed_plan)
        for name in names.lower().split(", ")
    }
    for name in table_names:
        validate_identifier(name, "table")
    # Bind CTE names too, so that a reference outside the CTE's scope cannot fall back to the session's catalog.
    bindings = {
        name: (
            tables[name]
            if name not in cte_names or name in tables
            else spark.range(0).select()
        )
        for name in table_names
    }
    cte_clauses = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in bindings
    )
    escaped_sql = sql_text.replace("{", "{{").replace("}", "}}")
    statement = (
        f"WITH {cte_clauses} SELECT * FROM (\n{escaped_sql}\n)"
        if bindings
        else sql_text
    )
    return spark.sql(
        statement, **{f"table_{name}": df for name, df in bindings.items()}
    )
