"""Structured Streaming jobs over the landing folder: incremental publishing, live
headcounts and late-arrival detection."""
