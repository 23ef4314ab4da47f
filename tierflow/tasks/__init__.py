"""Scheduler entry points: named tasks that take paths and write tables."""
