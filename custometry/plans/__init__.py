"""Whole jobs: each reads the input tables from a data folder and returns the
result DataFrame. Parameters default to the values the analyses use."""
