"""Lazy DataFrame operators: flattening, analytics, current-state merges."""
