"""Readers and writers for input tables, export files, zone tables and shared scratch space."""
