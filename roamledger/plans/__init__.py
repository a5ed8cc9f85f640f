"""End-to-end batch jobs that apply operators to source tables and write the results."""
