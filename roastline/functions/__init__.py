"""Shared column expressions and storage helpers."""
