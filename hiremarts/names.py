"""Validation of identifiers used in paths and SQL statements."""

import re

_SAFE_NAME = re.compile(r"[a-z_][a-z0-9_]{0,62}")


class UnsafeNameError(ValueError):
    """A tenant, schema, table or column name is missing or cannot be used safely."""


def is_safe_name(name: object) -> bool:
    return isinstance(name, str) and _SAFE_NAME.fullmatch(name) is not None


def validate_identifier(name: object, identifier_type: str) -> str:
    """Return ``name`` if it is safe, otherwise raise an ``UnsafeNameError`` that mentions ``identifier_type``."""
    if not is_safe_name(name):
        raise UnsafeNameError(
            f"The {identifier_type} name {name!r} is not 1 to 63 lower-case ASCII letters, digits or underscores "
            "without a leading digit"
        )
    return name
