"""Numeric kernels that run on a bounded input within a single Spark task."""
