"""Models for delinquency prediction, customer matching, job clustering and payment anomalies."""
