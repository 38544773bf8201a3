"""Batch jobs that fetch, land, conform, model, refresh and update the data."""
