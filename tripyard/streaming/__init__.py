"""Structured Streaming jobs over landing files and monthly yellow-cab files."""
