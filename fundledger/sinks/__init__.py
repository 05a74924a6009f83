"""Atomic table publishing and single-file exports."""
