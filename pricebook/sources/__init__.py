"""Readers and writers for ERP extracts, the price store, feeds, key lists and databases."""
