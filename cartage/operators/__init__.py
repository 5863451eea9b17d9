"""Operators for transferring, converting, merging, validating and profiling datasets."""
