"""Readers and writers: typed table scans, raw-text parsers and text sinks."""
