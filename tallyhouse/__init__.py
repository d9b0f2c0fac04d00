"""Sales totals by state and calendar period, from ``#``-delimited customer and sales text."""

__version__ = "0.1.0"
