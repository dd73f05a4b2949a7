"""Readers and writers for the routing tables."""
