"""Multi-step pipelines for model publishing, inference and the daily refresh."""
