"""Generic DataFrame operators with no county- or case-specific logic."""
