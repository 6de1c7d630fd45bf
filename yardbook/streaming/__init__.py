"""Streaming jobs that incrementally update tables as pages and scraped rows arrive."""
