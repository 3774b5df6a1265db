"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.session import create_small_dataframe

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ma mi mo ra ri ro".split(),
    "zu": "zu zel bru dve gle fus wex psy che ull ses ber".split(),
}
WORDS = {
    lang: ["".join(parts) for parts in product(syllables, repeat=3)]
    for lang, syllables in SYLLABLES.items()
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id row count key start kept spans fingerprint content payload check host bad aside part ids node n best "
    "rejected component_id contaminated a.b".split()
)


def prose(num_words: int, seed: int, lang: str = "ka") -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=num_words))


def documents(spark: SparkSession, texts: dict) -> DataFrame:
    return create_small_dataframe(
        spark, list(texts.items()), "doc_id bigint, text string"
    )


def add_dirty_data(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add dirty rows and columns that should not affect an operator's result.

    Each row gets an exact duplicate, a copy with a null ID, a copy with null text, and columns with clashing names.
    """
    nulled_dfs = [
        df.withColumn(name, F.lit(None).cast(df.schema[name].dataType))
        for name in (id_col, text_col)
    ]
    extra_cols = {name: F.create_map(F.lit(1), F.lit("x")) for name in CLASHING_NAMES}
    return (
        df.union(df)
        .union(nulled_dfs[0])
        .union(nulled_dfs[1])
        .withColumns(extra_cols)
        .coalesce(3)
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
