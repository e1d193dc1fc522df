"""Inputs and outputs: page responses, boundary shapes and Parquet tables."""
