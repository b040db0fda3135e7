"""Structured Streaming jobs: the license feed tagged and counted by area."""
