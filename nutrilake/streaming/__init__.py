"""Structured Streaming jobs: continuous log cleaning and upload processing."""
