"""Structured Streaming jobs: the payment processor and running totals."""
