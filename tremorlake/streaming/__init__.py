"""Structured Streaming jobs. Each job retains late-arriving rows and resumes from its checkpoint."""
