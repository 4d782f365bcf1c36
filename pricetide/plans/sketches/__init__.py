"""Approximate metrics from fixed-size sketches, for monitoring at a fraction of the cost of exact queries."""
