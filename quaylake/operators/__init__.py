"""Reusable relational operators over change logs and event streams."""

from quaylake.operators.history import (
    distinct_history,
    drop_hard_deletes,
    drop_soft_deletes,
    last_seen,
    merge_progress,
    newest_batch,
)
from quaylake.operators.latest import (
    Version,
    deciding_rows,
    fill,
    floor,
    floor_inside,
    key_maxima,
    latest,
    live_operation,
    matching_rows,
    not_soft_deleted,
    strict,
)

__all__ = [
    "Version",
    "deciding_rows",
    "distinct_history",
    "drop_hard_deletes",
    "drop_soft_deletes",
    "fill",
    "floor",
    "floor_inside",
    "key_maxima",
    "last_seen",
    "latest",
    "live_operation",
    "matching_rows",
    "merge_progress",
    "newest_batch",
    "not_soft_deleted",
    "strict",
]
