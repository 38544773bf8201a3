"""Fetch data from public APIs and parse the replies into rows."""
