"""Data sources and storage: the warehouse, the rule catalog, the state store and databases."""
