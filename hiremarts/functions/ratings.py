"""Net Promoter Score (NPS) expressions for candidate ratings."""

from pyspark.sql import Column

from hiremarts.functions.numbers import ColumnOrName, as_column


def is_rating(value: ColumnOrName) -> Column:
    """Return whether the value is a valid rating (1 to 10). 0 means no response; other values are input errors."""
    return as_column(value).between(1, 10)


def is_promoter(rating: ColumnOrName) -> Column:
    return as_column(rating).between(9, 10)


def is_passive(rating: ColumnOrName) -> Column:
    return as_column(rating).between(7, 8)


def is_detractor(rating: ColumnOrName) -> Column:
    return as_column(rating).between(1, 6)


def net_promoter_score(
    promoters: ColumnOrName, detractors: ColumnOrName, responses: ColumnOrName
) -> Column:
    """Compute the NPS, ranging from -100 (all detractors) to 100 (all promoters)."""
    return 100.0 * (as_column(promoters) - as_column(detractors)) / as_column(responses)
