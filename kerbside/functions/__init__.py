"""Column expression helpers built from native Spark functions, with no Python UDFs."""
