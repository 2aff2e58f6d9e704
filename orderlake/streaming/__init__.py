"""Restartable streaming jobs that incrementally update tables from order messages."""
