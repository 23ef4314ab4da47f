"""Jobs that audit, repair and clean up the stored layers."""
