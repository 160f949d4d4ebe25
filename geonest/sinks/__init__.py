"""Destinations: catalog tables, lake folders, JDBC stores, NDJSON files and HTTP upload."""
