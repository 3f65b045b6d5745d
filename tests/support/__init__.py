"""Helpers for building test tables, computing expected results and comparing them with actual output."""
