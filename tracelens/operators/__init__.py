"""Generic operators over event logs and measurements."""

from tracelens.operators.graph import longest_chain, root_ancestors
from tracelens.operators.sequence import (
    event_gaps, running_total, state_intervals, transitions, with_neighbor,
)
from tracelens.operators.stats import (
    approx_distinct_per, approx_quantiles, density_grid, distinct_per, frequency, histogram,
    least_squares, pearson, rate_by, top_k,
)

__all__ = [
    "longest_chain", "root_ancestors", "event_gaps", "running_total", "state_intervals", "transitions",
    "with_neighbor",
    "approx_distinct_per", "approx_quantiles", "density_grid", "distinct_per", "frequency",
    "histogram", "least_squares", "pearson", "rate_by", "top_k",
]
