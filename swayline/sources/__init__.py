"""Readers for stored tables, sensor files, result files and the live counter."""
