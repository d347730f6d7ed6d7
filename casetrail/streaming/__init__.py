"""Structured Streaming jobs over the click topic. Each resumes from its checkpoint."""
