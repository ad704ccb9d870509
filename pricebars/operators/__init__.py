"""Shared DataFrame operators, all designed to keep hot keys from overloading a single task."""
