"""Structured Streaming versions of the jobs, fed by landed files as they arrive."""
