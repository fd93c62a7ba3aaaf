"""Readers, writers and loaders."""
