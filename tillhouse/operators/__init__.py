"""Reusable DataFrame operators that are independent of the warehouse tables."""
