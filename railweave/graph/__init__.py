"""Iterative graph algorithms implemented as joins and aggregations over numeric station ids."""
