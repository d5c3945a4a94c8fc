"""Café chain jobs: daily report normalisation, rankings, and menu and geospatial analysis."""
