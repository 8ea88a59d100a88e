"""Structured Streaming versions of the landing-zone load and its monitors."""
