"""Readers: tables, delimited transaction exports, metadata files and saved results."""
