"""Reusable DataFrame operators. Each takes and returns DataFrames and leaves
the action to the caller; keys, orders and tie-breakers are arguments."""
