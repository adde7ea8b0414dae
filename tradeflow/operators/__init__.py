"""Generic DataFrame operators behind the charts: series, flow links, rankings, trends."""

from tradeflow.operators.links import flow_links
from tradeflow.operators.ranking import ascending_position, top_n_breakdown
from tradeflow.operators.series import series_by_category, series_faceted
from tradeflow.operators.stack import stack_variants
from tradeflow.operators.trend import local_quadratic_trend

__all__ = [
    "ascending_position",
    "flow_links",
    "local_quadratic_trend",
    "series_by_category",
    "series_faceted",
    "stack_variants",
    "top_n_breakdown",
]
