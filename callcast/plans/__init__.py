"""Multi-step jobs that chain the operators into the daily refresh."""
