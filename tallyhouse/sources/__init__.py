"""Readers and writers for raw tables, CSV deliveries, write calls and stored results."""
