"""Scans and sinks: landed tables, API payloads, the feature table, CSV and JSON exports, the model catalog."""
