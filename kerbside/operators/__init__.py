"""Domain-independent DataFrame operators: reshaping, ranking, spatial search and graphs."""
