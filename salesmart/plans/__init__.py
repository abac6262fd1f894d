"""Warehouse models and reports composed from the operators."""
