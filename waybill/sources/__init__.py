"""Data sources and sinks: table definitions, folders of plain or versioned tables, and raw feeds."""
