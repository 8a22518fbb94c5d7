"""Incremental jobs that keep keyed tables current as feed rows and reports arrive."""
