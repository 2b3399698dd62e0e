"""Declarative per-service settings that the operators compile into column expressions."""
