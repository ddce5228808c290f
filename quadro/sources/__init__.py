"""Readers and writers: register tables, landing listings, CSV, ZIP and JSON files."""
