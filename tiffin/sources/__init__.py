"""Schemas and document parsing for the order, bonus and delivery source systems."""
