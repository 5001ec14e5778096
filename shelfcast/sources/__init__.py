"""Readers for source tables and raw files, and writers for job outputs."""
