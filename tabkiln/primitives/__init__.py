"""Distributed primitives that give exact results with bounded memory on large tables with skewed keys."""
