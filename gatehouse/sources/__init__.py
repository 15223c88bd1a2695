"""Scans, loads and table writers: raw files, declared loads and layered catalog tables."""
