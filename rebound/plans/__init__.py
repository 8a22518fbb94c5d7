"""Named jobs: each takes ``(spark, root)`` and returns a lazy DataFrame."""
