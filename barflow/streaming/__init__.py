"""Structured Streaming jobs that incrementally update stored tables with new, late and corrected rows."""
