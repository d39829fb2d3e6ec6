"""Structured Streaming jobs over landed replies and the chat export."""
