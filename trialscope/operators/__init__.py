"""Reusable relational operators built from Spark DataFrame primitives."""

from trialscope.operators.components import connected_components
from trialscope.operators.indexing import drop_first_row, join_on_index, row_index
from trialscope.operators.lookup import (
    containing_pairs,
    exclude_containing,
    exclude_exact,
    exclude_values,
    keep_exact,
)
from trialscope.operators.ranking import frequency, rank_order, top_k, top_k_per_group
from trialscope.operators.sequence import running_last, time_bucket, with_previous

__all__ = [
    "connected_components",
    "containing_pairs",
    "drop_first_row",
    "exclude_containing",
    "exclude_exact",
    "exclude_values",
    "frequency",
    "join_on_index",
    "keep_exact",
    "rank_order",
    "row_index",
    "running_last",
    "time_bucket",
    "top_k",
    "top_k_per_group",
    "with_previous",
]
