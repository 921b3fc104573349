"""Planning jobs: future calendar dates, volume plans, carrier quotas and planned scan schedules."""
