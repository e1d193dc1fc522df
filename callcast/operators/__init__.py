"""DataFrame-to-DataFrame operators: cleaning, series, forecasts, ingest and reports."""
