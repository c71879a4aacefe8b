"""Spark analytics for a school whose students review each other's work."""

from peerlake.school import School
from peerlake.session import build_session
from peerlake.sources.store import Store, open_school

__all__ = ["School", "Store", "build_session", "open_school"]
