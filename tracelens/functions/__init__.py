"""Column expressions shared by the analyses."""
from tracelens.functions.expressions import (
    grid_cell, percent, percent_label, ratio, time_bucket,
)

__all__ = [
    
    
    "grid_cell", "percent", "percent_label", "ratio", "time_bucket",
]
