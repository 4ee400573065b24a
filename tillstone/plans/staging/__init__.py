"""Typed staging tables, with quarantine tables for invalid rows."""
