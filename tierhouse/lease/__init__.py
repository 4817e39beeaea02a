"""The lease-finance warehouse: its sources, business rules and models."""
