"""Structured Streaming: the publishing stream and the streaming sync."""
