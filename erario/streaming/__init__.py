"""Structured Streaming jobs that keep zone tables current as files, lines and loads arrive."""
