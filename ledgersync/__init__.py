"""A retail chain's sales-and-returns ledger on Spark, with its audits and reports."""
