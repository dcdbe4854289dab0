"""Readers, writers and file system helpers for job tables."""
