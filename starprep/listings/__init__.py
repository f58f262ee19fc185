"""Schemas, business rules and storage layout for property listings."""
