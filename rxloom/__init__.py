"""Spark jobs for a pharma commercial data warehouse: sales, inventory and patient journeys."""

from rxloom.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
