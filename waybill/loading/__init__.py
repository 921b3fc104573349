"""Warehouse load jobs. Every job validates its input first, quarantines rejected rows, and is idempotent."""
