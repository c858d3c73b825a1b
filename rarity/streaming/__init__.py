"""Structured Streaming jobs: grid cell counts and frequent-item state over arriving rows."""
