"""Structured Streaming queries and utilities for replay, monitoring and lifecycle management."""
