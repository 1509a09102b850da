"""Warehouse queries for dashboards and analysts, implemented as DataFrame transformations."""
