"""Column expressions for the source data formats. All are evaluated natively in the JVM."""
