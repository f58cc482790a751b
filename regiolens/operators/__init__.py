"""Reusable DataFrame -> DataFrame operators."""

from regiolens.operators import cleaning, ordered, relational

__all__ = ["cleaning", "ordered", "relational"]
