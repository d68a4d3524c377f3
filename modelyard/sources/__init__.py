"""Utilities for reading inputs and for storing, publishing and exporting results."""
