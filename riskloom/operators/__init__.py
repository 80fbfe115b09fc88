"""Algorithms shared across the package. None of them reads or writes user files."""
