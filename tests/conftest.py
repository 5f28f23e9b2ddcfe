"""Fixtures for the test suite."""

from support import spark

__all__ = ["spark"]
