"""Readers and writers for landed files, stored tables, the catalog and databases."""
