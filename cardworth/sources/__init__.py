"""Readers and writers for input tables, JSON downloads, persisted results and reports."""
