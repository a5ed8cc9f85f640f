"""Read source tables and input files, and persist result tables."""
