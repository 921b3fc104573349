"""End-to-end pipelines run by a scheduler: warehouse build, nightly load, reporting and maintenance."""
