"""Data sources and sinks: topics, JSON deliveries, stored tables and scratch storage."""
