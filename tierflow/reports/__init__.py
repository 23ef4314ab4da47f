"""Reports on raw crash records.

Each report aggregates first, so window functions run over days, months or blocks rather than
individual records. Data skew by region or street therefore adds no cost to the window stage.
"""
