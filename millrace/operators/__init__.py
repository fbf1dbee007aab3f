"""Reusable table operators built from Spark DataFrame primitives."""

from millrace.operators.aggregates import (
    avg_and_count_by,
    collect_by,
    count_by,
    row_count,
    sql_over_views,
    sum_by,
    sum_with_label,
)
from millrace.operators.filters import (
    drop_header,
    drop_incomplete,
    explode_tokens,
    filter_contains,
    filter_groups,
    filter_non_empty,
    threshold_label,
)
from millrace.operators.joins import exclude_values, frequent_keys, join_lookup, keep_values
from millrace.operators.ml import (
    assemble_features,
    fit_logistic,
    fit_stages,
    index_categories,
    load_and_score,
    save_model,
)
from millrace.operators.ordering import (
    consecutive_index,
    single_partition,
    sort_by_measure,
    sort_with_tiebreak,
    top_k,
)
from millrace.operators.parsing import keep_parsed, parse_records, rejected_parsed
from millrace.operators.sketches import approx_distinct, approx_quantiles, frequent_values

__all__ = [
    "approx_distinct",
    "assemble_features",
    "approx_quantiles",
    "avg_and_count_by",
    "collect_by",
    "consecutive_index",
    "count_by",
    "drop_header",
    "drop_incomplete",
    "exclude_values",
    "explode_tokens",
    "filter_contains",
    "filter_groups",
    "filter_non_empty",
    "fit_logistic",
    "fit_stages",
    "frequent_keys",
    "frequent_values",
    "index_categories",
    "join_lookup",
    "keep_parsed",
    "keep_values",
    "load_and_score",
    "parse_records",
    "rejected_parsed",
    "row_count",
    "save_model",
    "single_partition",
    "sort_by_measure",
    "sort_with_tiebreak",
    "sql_over_views",
    "sum_by",
    "sum_with_label",
    "threshold_label",
    "top_k",
]
