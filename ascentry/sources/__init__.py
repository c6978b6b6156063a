"""Readers and writers for text formats, stored tables and shared scratch space."""
