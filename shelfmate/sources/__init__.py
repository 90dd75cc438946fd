"""Readers and writers for text files, input tables, stage tables and scratch storage."""
