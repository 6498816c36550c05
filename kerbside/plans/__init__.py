"""DataFrame plans of the analytics jobs (ingest, grid, incidents, dashboard, forecast, evaluation)."""
