"""Structured Streaming jobs: the scheduled archive refresh and the request-log stream."""
