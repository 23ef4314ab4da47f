"""Compact, mergeable sketches for approximating non-additive aggregates."""
