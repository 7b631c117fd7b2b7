"""Structured Streaming jobs. Each resumes from its checkpoint given the same work directory."""
