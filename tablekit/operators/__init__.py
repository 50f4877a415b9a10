"""Reusable DataFrame operators."""

from tablekit.operators.aggregates import (
    approx_distinct,
    column_extremes,
    column_mean,
    column_sum,
    correlation,
    distinct_count,
    group_concat,
    group_count,
    group_mean,
    missing_count,
    row_count,
    token_counts,
    uniqueness_check,
    value_counts,
)
from tablekit.operators.custom import apply_scalar, flat_map_rows, map_reduce
from tablekit.operators.matrix import gram, matrix_chain, matrix_multiply
from tablekit.operators.pairs import co_occurrence
from tablekit.operators.positions import file_order_range, row_at, with_file_position, with_sorted_position
from tablekit.operators.relational import (
    distinct_rows,
    drop_incomplete,
    filter_contains,
    filter_equal,
    filter_missing,
    filter_range,
    first_rows,
    select_columns,
    select_positions,
    sort_rows,
    top_group,
    union_all,
)
from tablekit.operators.sizing import broadcast_if_small, has_at_most

__all__ = [
    "apply_scalar",
    "approx_distinct",
    "broadcast_if_small",
    "co_occurrence",
    "column_extremes",
    "column_mean",
    "column_sum",
    "correlation",
    "distinct_count",
    "distinct_rows",
    "drop_incomplete",
    "file_order_range",
    "filter_contains",
    "filter_equal",
    "filter_missing",
    "filter_range",
    "first_rows",
    "flat_map_rows",
    "gram",
    "group_concat",
    "group_count",
    "group_mean",
    "has_at_most",
    "map_reduce",
    "matrix_chain",
    "matrix_multiply",
    "missing_count",
    "row_at",
    "row_count",
    "select_columns",
    "select_positions",
    "sort_rows",
    "token_counts",
    "top_group",
    "union_all",
    "uniqueness_check",
    "value_counts",
    "with_file_position",
    "with_sorted_position",
]
