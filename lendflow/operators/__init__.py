"""Generic DataFrame transformations with no lending-specific logic."""
