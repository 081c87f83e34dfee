"""Readers and writers for typed tables, raw text exports, CSV and versioned output directories."""
