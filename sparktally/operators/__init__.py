"""Reusable DataFrame operators: relational building blocks and token tables."""

from sparktally.operators.relational import (
    attach_group_size,
    coerce_columns,
    derive_column,
    drop_columns,
    filter_rows,
    first_rows,
    flat_map,
    flat_map_to,
    group_count,
    group_stats,
    group_sum,
    has_at_most,
    join_dimensions,
    pivot_wide,
    sort_rows,
    top_k,
    top_k_per_group,
    with_global_position,
)
from sparktally.operators.tokenize import (
    PatternAnalyzer,
    explode_delimited,
    tokenize_letters,
    tokenize_split,
    tokenize_standard,
    tokenize_with,
)

__all__ = [
    "PatternAnalyzer",
    "attach_group_size",
    "coerce_columns",
    "derive_column",
    "drop_columns",
    "explode_delimited",
    "filter_rows",
    "first_rows",
    "flat_map",
    "flat_map_to",
    "group_count",
    "group_stats",
    "group_sum",
    "has_at_most",
    "join_dimensions",
    "pivot_wide",
    "sort_rows",
    "tokenize_letters",
    "tokenize_split",
    "tokenize_standard",
    "tokenize_with",
    "top_k",
    "top_k_per_group",
    "with_global_position",
]
