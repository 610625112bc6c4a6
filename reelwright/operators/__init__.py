"""Domain-agnostic DataFrame operators and fitted stages. Columns and settings are passed as arguments."""
