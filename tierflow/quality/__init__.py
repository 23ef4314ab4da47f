"""Data quality checks and profiles that detect feed issues before they reach gold."""
