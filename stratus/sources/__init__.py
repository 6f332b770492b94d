"""Declared schemas, readers of the raw tables, snapshot parsing and sinks."""
