"""Batch jobs over the store's tables; each takes ``(spark, root)`` plus optional parameters."""
