"""String expressions for formatting names and normalizing labels."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremarts.functions.numbers import ColumnOrName


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the names with a space. Nulls are treated as empty strings, and the space is always included."""
    return F.concat_ws("", first_name, F.lit(" "), last_name)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize a free-text label for grouping by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))
