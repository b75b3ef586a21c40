"""Migration-planning analytics for an estate of XML job definitions."""
