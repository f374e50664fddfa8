"""Composed jobs: the cleaning pipeline and the per-query entry points."""
