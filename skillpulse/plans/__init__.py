"""Whole jobs: each reads a folder of input tables and returns a result DataFrame."""
