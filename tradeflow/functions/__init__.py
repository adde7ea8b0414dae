"""Column expressions and join helpers shared by the operators and plans."""

from tradeflow.functions.columns import (
    collapse_channel,
    is_foreign,
    percent_of,
    status_order,
    status_score,
    strict_sum,
    version_window_predicate,
)
from tradeflow.functions.joins import broadcast_if_bounded, null_safe_join, null_safe_on

__all__ = [
    "broadcast_if_bounded",
    "collapse_channel",
    "is_foreign",
    "null_safe_join",
    "null_safe_on",
    "percent_of",
    "status_order",
    "status_score",
    "strict_sum",
    "version_window_predicate",
]
