"""Storage for input tables, bronze CSV datasets, warehouse tables and shared scratch space."""
