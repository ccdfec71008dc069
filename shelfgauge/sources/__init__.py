"""Readers and writers for sheet files, CSV exports, the warehouse and scratch storage."""
