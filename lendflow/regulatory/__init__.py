"""Regulatory-style reports and their archive. The layouts are internal, not official forms."""
