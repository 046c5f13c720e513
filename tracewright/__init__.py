"""Spark analyses of compute-cluster workload traces.

The package turns the six trace tables (machine, job, task, constraint and
usage logs) plus raw landed CSV lines into answers about capacity, scheduling,
evictions, placement, resource use and their correlations. Every analysis is a
function from DataFrames to a DataFrame built from Spark's own operators, so
Catalyst plans it and the caller owns the session and the output.
"""

__all__ = ["schemas"]
