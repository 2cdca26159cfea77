"""Table builds, KPI plans, load pipelines and query entry points."""
