"""Structured Streaming jobs over receipts uploaded by the tills."""
