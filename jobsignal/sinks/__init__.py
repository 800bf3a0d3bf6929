"""Sinks: JSON Lines folders, search documents and bulk-load export files."""
