"""The daily facility rollup used by dashboards, and the jobs that keep it in sync with the shipment fact table."""
