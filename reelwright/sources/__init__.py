"""Readers and writers for tables, landing directories, CSV, JSON, positional line files and job outputs."""
