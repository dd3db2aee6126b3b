"""Readers and writers at the edges: the lake, CSV text, JSON feeds, seeds, warehouses."""
