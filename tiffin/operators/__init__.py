"""Reusable DataFrame operators, independent of the food delivery domain."""
