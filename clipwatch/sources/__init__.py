"""Readers and writers for declared inputs, file directories and output tables."""
