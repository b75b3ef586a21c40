"""Payment jobs: bill matching, settlement, screening and analytics."""
