"""Catalog of the BI tool's dashboards, their elements (tiles), and the marts they read."""
