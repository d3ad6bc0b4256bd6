"""Storage layer: transactional Parquet tables, the ledger, and shared scratch space."""
