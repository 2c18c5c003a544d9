"""Structured Streaming jobs over invoices as they load."""
