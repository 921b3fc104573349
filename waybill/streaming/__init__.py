"""Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, and results do not depend on file order or batching. Each job processes the available
files and returns its output table, or runs continuously if ``interval`` is set.
"""
