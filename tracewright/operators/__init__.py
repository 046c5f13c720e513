"""Reusable steps of the analyses: per-task collapses, top-k, correlation, intervals, merges."""
