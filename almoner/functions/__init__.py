"""Shared utilities for JSON parsing and skew handling."""
