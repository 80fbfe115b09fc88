"""Versioned folders for publishing job outputs and reading upstream outputs."""
