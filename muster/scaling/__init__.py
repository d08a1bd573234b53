"""Skew-resistant joins, rankings, time series operators and graph traversals."""
