"""Structured Streaming jobs that keep customer and revenue tables current
while invoice lines arrive."""
