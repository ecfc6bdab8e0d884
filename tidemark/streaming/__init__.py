"""Structured Streaming entry points: continuous capture and per-micro-batch history loads."""
