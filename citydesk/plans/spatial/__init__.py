"""Spatial and spatiotemporal jobs: proximity joins, clustering, hotspots and sampling."""
