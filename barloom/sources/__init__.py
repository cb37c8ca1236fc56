"""Readers and writers for input tables, file formats and tables that support safe updates."""
