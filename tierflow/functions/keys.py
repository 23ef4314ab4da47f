"""Expressions for hashing and validating record and group keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sha1, struct, to_json

from tierflow.functions.basics import ColumnOrName, column


def hash_key(*column_names: str) -> Column:
    """Return the hex SHA-1 of the columns serialized as a compact JSON object, omitting nulls.

    Persisted keys depend on this format, so the options are pinned, not read from the session.
    """
    options = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    return sha1(to_json(struct(*map(column, column_names)), options))


def is_valid_key(key: ColumnOrName) -> Column:
    """Return whether the key is neither null nor empty, and so can identify a record."""
    return column(key).isNotNull() & (column(key) != "")
