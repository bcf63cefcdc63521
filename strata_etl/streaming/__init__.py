"""Incremental execution: the layer graph run as restartable Structured Streaming flows."""
