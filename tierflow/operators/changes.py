"""Merges into keyed tables, expressed as row-level change data capture (CDC) records.

A merge first computes its change rows, which have the table's columns plus `change_type`. They hold
absolute values, so applying them is idempotent and the change log is enough to rebuild any past
version of the table. All key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from tierflow.functions.basics import all_of
from tierflow.operators.joins import lookup_join

CHANGE_TYPE = "change_type"
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

# Computes a matched row's new column value from the stored and incoming values.
CombineFn = Callable[[Column, Column], Column]


def add(stored: Column, incoming: Column) -> Column:
    """Return the sum, or null if either value is null."""
    return stored + incoming


def add_known(stored: Column, incoming: Column) -> Column:
    """Sum the non-null values, matching the result of a full recomputation."""
    return coalesce(stored + incoming, stored, incoming)


def take_incoming(_stored: Column, incoming: Column) -> Column:
    """Return the incoming value, even if it is null."""
    return incoming


def is_after_image() -> Column:
    """Return whether a change row is an after image: an insert or an update postimage."""
    return col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)


def change_sign() -> Column:
    """Return +1 for inserts and postimages, and -1 for deletes and preimages."""
    return when(is_after_image(), 1).otherwise(-1)


def compute_merge_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    combine_fns: Mapping[str, CombineFn],
    delete_when: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute the change rows for upserting a source with unique keys into the target.

    Unmatched source rows are inserted. Matched rows update the columns in `combine_fns` and keep
    the rest. A row is deleted if its merged values, passed as a struct, satisfy `delete_when`.
    """
    columns = target_df.columns
    stored_df = target_df.select(*keys, struct(*columns).alias("_before"))
    before = col("_before")

    def merge_column(name: str) -> Column:
        stored_value = col(f"_before.{name}")
        return (
            combine_fns[name](stored_value, col(name)).alias(name)
            if name in combine_fns
            else stored_value
        )

    after = when(before.isNull(), struct(*columns)).otherwise(
        struct(*map(merge_column, columns))
    )
    if delete_when is not None:
        after = when(delete_when(after), None).otherwise(after)
    return build_change_rows(
        lookup_join(source_df, stored_df, keys).select(before, after)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change rows from the old snapshot to the new one. Both must have unique keys."""
    row = struct(*old_df.columns)
    join_condition = all_of(
        col("_before")[key].eqNullSafe(col("_after")[key]) for key in keys
    )
    return build_change_rows(
        old_df.select(row.alias("_before")).join(
            new_df.select(row.alias("_after")), join_condition, "full"
        )
    )


def build_change_rows(pairs_df: DataFrame) -> DataFrame:
    """Build change rows from before and after struct columns, where null marks an absent row."""
    before, after = col("_before"), col("_after")
    before_change_type = when(after.isNull(), DELETE).otherwise(PREIMAGE)
    after_change_type = when(before.isNull(), INSERT).otherwise(POSTIMAGE)
    images = array(
        struct(before.alias("row"), before_change_type.alias(CHANGE_TYPE)),
        struct(after.alias("row"), after_change_type.alias(CHANGE_TYPE)),
    )
    return (
        pairs_df.toDF("_before", "_after")
        .select(inline(when(~before.eqNullSafe(after), images)))
        .filter(col("row").isNotNull())
        .select("row.*", CHANGE_TYPE)
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target with a single merge's changes applied."""
    is_after = is_after_image()
    unchanged_df = lookup_join(
        target_df, changes_df.filter(~is_after).select(*keys), keys, "left_anti"
    )
    return unchanged_df.unionByName(
        changes_df.filter(is_after).select(*target_df.columns)
    )


def replay_changes(
    changes_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Rebuild a table from its complete change log, ordered by `sequence_col`.

    Replaying the log for a subset of the table rebuilds that subset: a row that an update moved out
    of it has a preimage as its last change and is excluded.
    """
    latest_change = max_by(
        struct(*columns, CHANGE_TYPE), struct(sequence_col, is_after_image())
    )
    return (
        changes_df.groupBy(*keys)
        .agg(latest_change.alias("last"))
        .select("last.*")
        .filter(is_after_image())
        .drop(CHANGE_TYPE)
    )


def compute_net_changes(
    changes_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Collapse a range of the change log to one net change per key.

    `before` and `after` are structs of the row at the start and end, null where it didn't exist.
    `change_type` is "insert", "update" or "delete", and `commits` counts the merges that changed
    the key. Rows inserted and then deleted within the range are excluded.
    """
    image = struct(is_after_image().alias("is_after"), struct(*columns).alias("row"))
    sort_key = struct(sequence_col, is_after_image())
    first_last_df = changes_df.groupBy(*keys).agg(
        min_by(image, sort_key).alias("first"),
        max_by(image, sort_key).alias("last"),
        count_if(col(CHANGE_TYPE) != PREIMAGE).alias("commits"),
    )
    existed_before = ~col("first.is_after")
    exists_after = col("last.is_after")
    return first_last_df.filter(existed_before | exists_after).select(
        *keys,
        when(~existed_before, INSERT)
        .when(~exists_after, DELETE)
        .otherwise("update")
        .alias(CHANGE_TYPE),
        "commits",
        when(existed_before, col("first.row")).alias("before"),
        when(exists_after, col("last.row")).alias("after"),
    )


def change_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count inserted, updated, deleted and all affected rows."""
    change_type = col(CHANGE_TYPE)
    return {
        "num_inserted_rows": count_if(change_type == INSERT),
        "num_updated_rows": count_if(change_type == POSTIMAGE),
        "num_deleted_rows": count_if(change_type == DELETE),
        "num_affected_rows": count_if(change_type != PREIMAGE),
    }
