"""Relational building blocks of the reports, and approximate aggregates."""

from clickreports.operators.relational import (
    count_by_key,
    distinct_pairs,
    filter_event,
    filter_user,
    having_min_kinds,
    kinds_per_user,
    number_rows,
    project_alias,
    top_k,
    top_k_per_group,
)

__all__ = [
    "count_by_key",
    "distinct_pairs",
    "filter_event",
    "filter_user",
    "having_min_kinds",
    "kinds_per_user",
    "number_rows",
    "project_alias",
    "top_k",
    "top_k_per_group",
]
