"""Reusable DataFrame operators that Spark has no single built-in for.

Each is a composition of built-in DataFrame operations, planned by Catalyst
and run on the executors."""
