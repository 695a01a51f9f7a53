"""Readers and writers for tables, reports and models."""
