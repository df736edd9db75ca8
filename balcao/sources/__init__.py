"""Schemas, readers, line parsers and sinks."""
