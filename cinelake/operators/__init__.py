"""Reusable DataFrame operators: projections, filters, joins, aggregates and history."""

from cinelake.operators.aggregates import (
    best_per_key,
    column_bounds,
    count_distinct_values,
    dedupe_by_key,
    distinct_rows,
    first_groups,
    group_count,
    group_count_distinct,
    option_list,
    ranked_top,
    row_count,
    share_of_total,
    top_per_group,
    top_values,
    union_by_name,
)
from cinelake.operators.columns import (
    drop_nulls,
    fill_by_column,
    fill_by_type,
    lower_names,
    normalize_headers,
    normalize_name,
    project,
    rename_columns,
    select_present,
    with_constants,
)
from cinelake.operators.filters import (
    current_rows,
    exclude_sentinel,
    exclude_values,
    filter_above,
    filter_between,
    optional_equals,
)
from cinelake.operators.joins import (
    broadcast_if_small,
    enrich_left,
    lookup_key,
    lookup_on,
    star_join,
)

__all__ = [
    "best_per_key",
    "broadcast_if_small",
    "column_bounds",
    "count_distinct_values",
    "current_rows",
    "dedupe_by_key",
    "distinct_rows",
    "drop_nulls",
    "enrich_left",
    "exclude_sentinel",
    "exclude_values",
    "fill_by_column",
    "fill_by_type",
    "filter_above",
    "filter_between",
    "first_groups",
    "group_count",
    "group_count_distinct",
    "lookup_key",
    "lookup_on",
    "lower_names",
    "normalize_headers",
    "normalize_name",
    "optional_equals",
    "option_list",
    "project",
    "ranked_top",
    "rename_columns",
    "row_count",
    "select_present",
    "share_of_total",
    "star_join",
    "top_per_group",
    "top_values",
    "union_by_name",
    "with_constants",
]
