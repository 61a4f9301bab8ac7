"""Structured Streaming jobs that keep bronze and derived tables current as deliveries arrive."""
