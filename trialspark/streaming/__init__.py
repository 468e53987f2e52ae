"""Structured Streaming jobs: masking and unification of arriving feeds, and feed monitors."""
