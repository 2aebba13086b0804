"""Readers and writers for edge-list text files, result tables and incrementally updated tables."""
