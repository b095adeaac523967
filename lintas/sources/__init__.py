"""Readers for the platform's raw tables and broker records, and the sinks jobs write to."""
