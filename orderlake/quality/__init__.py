"""Integrity checks, data contracts and audits."""
