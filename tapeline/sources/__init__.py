"""Readers for stored tables, topics and JSON Lines files, all with explicit schemas."""
