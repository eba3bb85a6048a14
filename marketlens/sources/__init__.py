"""Readers for landed feed files and writers for report tables."""
