"""Relational building blocks used by the plans: nesting, flat joins, change capture, reports."""
