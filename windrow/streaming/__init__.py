"""Restartable Structured Streaming jobs and their state management."""
