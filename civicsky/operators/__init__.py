"""Reusable DataFrame operators shared across plans and designed to handle data skew."""
