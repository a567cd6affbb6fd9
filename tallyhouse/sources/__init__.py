"""Readers that load tables, archives, JSON files and binary reports into DataFrames."""
