"""Structured Streaming jobs over digit scans and labels."""
