"""Geospatial injury analysis: grids, hotspots, regions, zones and incident record linkage."""
