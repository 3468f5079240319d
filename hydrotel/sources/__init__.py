"""Inputs: archive listings, ZIP archives and their members, and legacy CSV exports."""
