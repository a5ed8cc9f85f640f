"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators take their input column names as
arguments and ignore all other columns. Row-level operators return one row per input row: the
passthrough columns listed in `keep`, then the result columns, which replace any with the same name.
"""
