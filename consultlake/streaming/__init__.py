"""Structured Streaming jobs: continuous landing, running counts, token watch and manifest refresh."""
