"""Composed jobs: the daily pipeline and ready-to-run jobs over input tables."""
