"""Readers and writers for input tables and tables maintained by jobs."""
