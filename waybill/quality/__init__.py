"""Data quality rules and the audits that detect violations."""
