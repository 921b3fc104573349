"""Operational lookups for individual parcels, customers and carriers, and extracts for downstream use.

Parquet has no indexes, so these jobs rely on partitioning by month and sorting by the lookup key to skip data.
"""
