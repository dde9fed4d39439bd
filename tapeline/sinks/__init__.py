"""Retry-safe writers and their shared directory layout."""
