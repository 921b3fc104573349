"""Synthetic data at any scale, for demos and load tests.

The data is deliberately skewed, because uniform data would hide the hot keys and seasonality that slow down real jobs.
"""
