"""Multi-job pipelines that can be resumed after an interruption."""
