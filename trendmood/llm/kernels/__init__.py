"""Compute kernels for the operators. Each processes one batch of rows inside a Spark task."""
