"""Fixtures shared by all tests."""

from tests.support.fixtures import configure, data_dir, small_dir, spark

__all__ = ["configure", "data_dir", "small_dir", "spark"]
