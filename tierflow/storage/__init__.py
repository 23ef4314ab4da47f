"""Parquet and catalog table sinks, and the state tracking that makes writes restartable."""
