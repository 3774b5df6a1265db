"""Operators that prepare web pages and documents for training language models.

Every operator takes DataFrames and reads only the specified columns, so extra columns never cause name collisions.
Edge cases are handled consistently: null text is treated as empty, rows with a null id are dropped, and rows are
deduplicated by id, keeping the one with the greatest text value. Empty input produces an empty result.
"""
