"""Readers and writers for input files and tables."""
