"""Inputs and outputs: declared schemas, loading, publishing and file layout."""
