"""Geospatial queries over archived records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.geo.grids import find_hot_spots, smoothed_density
from tierflow.geo.incidents import group_reports, pair_reports
from tierflow.geo.regions import wrong_regions
from tierflow.geo.zones import divide_into_zones
from tierflow.sources.archive import Archive


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, injuries and smoothed density for each grid cell."""
    return smoothed_density(Archive(spark, data_dir).bronze())


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into hot spots and corridors."""
    return find_hot_spots(Archive(spark, data_dir).bronze())


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocated records whose stored region is missing or isn't the containing region."""
    archive = Archive(spark, data_dir)
    return wrong_regions(archive.bronze(), archive.outlines())


def nearby_report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of record ids reported within 30 minutes and 50 metres of each other."""
    return pair_reports(Archive(spark, data_dir).bronze())


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby reports transitively into incidents to avoid double counting."""
    return group_reports(Archive(spark, data_dir).bronze())


def response_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geolocated records into twelve compact zones, with centroids for stationing crews."""
    return divide_into_zones(Archive(spark, data_dir).bronze())
