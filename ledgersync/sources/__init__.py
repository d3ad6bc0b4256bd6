"""Read the point-of-sale tables from Parquet or a database and validate them."""
