"""Readers that turn landed files and stored feeds into typed DataFrames."""
