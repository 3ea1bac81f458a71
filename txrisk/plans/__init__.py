"""Batch jobs. Each takes paths and settings, composes operators and writes its outputs."""
