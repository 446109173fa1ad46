"""Readers that turn raw lines and files into typed DataFrames, and the sinks."""
