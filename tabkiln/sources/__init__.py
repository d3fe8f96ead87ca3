"""Readers and writers for tables, uploaded files and fitted models."""
