"""Transformations from source tables to ledger rows for the sales and returns feeds."""
