"""Staging views and star schema tables, each defined as a DataFrame transformation."""
