"""Readers for input folders, delivery tables and the watcher's saved state."""
