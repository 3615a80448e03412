"""Structured Streaming jobs over arriving lap and pit stop rows."""
