"""Readers for the employee tables and for delivered CSV export files."""
