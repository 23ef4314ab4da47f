"""Detect drift between incoming and stored schemas by name, ignoring order and nullability."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaDrift:
    """Columns that were added, are missing or changed type relative to the stored schema."""

    added: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()
    type_changed: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.added or self.missing or self.type_changed)

    def __str__(self) -> str:
        columns_by_kind = vars(self).items()
        return "; ".join(
            f"{kind} {', '.join(columns)}"
            for kind, columns in columns_by_kind
            if columns
        )


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its SQL type string."""
    return {field.name: field.dataType.simpleString() for field in schema}


def compare_schemas(incoming: StructType, stored: StructType) -> SchemaDrift:
    """Return the drift of the incoming schema relative to the stored one."""
    incoming_types = get_column_types(incoming)
    stored_types = get_column_types(stored)
    return SchemaDrift(
        added=tuple(name for name in incoming_types if name not in stored_types),
        missing=tuple(name for name in stored_types if name not in incoming_types),
        type_changed=tuple(
            name
            for name in incoming_types
            if stored_types.get(name, incoming_types[name]) != incoming_types[name]
        ),
    )


def warn_on_drift(incoming: StructType, stored: StructType, target: str) -> SchemaDrift:
    """Log a warning on schema drift and return the drift. Drift alone never fails a job."""
    drift = compare_schemas(incoming, stored)
    if drift:
        log.warning("Incoming columns differ from those of %s: %s", target, drift)
    return drift
