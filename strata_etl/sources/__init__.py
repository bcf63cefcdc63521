"""Readers for the raw inputs: tables, landing files and seeded sources."""
