"""Readers and writers for the signal store and the side tables."""
