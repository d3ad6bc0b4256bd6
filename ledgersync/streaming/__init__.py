"""Structured Streaming jobs for headers, movements and invoices that arrive as files."""
