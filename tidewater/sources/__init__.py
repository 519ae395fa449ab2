"""Readers: files, file streams and message topics."""
