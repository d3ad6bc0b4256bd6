"""Data quality audits that explain dropped, duplicated and incorrect feed rows."""
