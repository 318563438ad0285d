"""Reports based on models fitted to request logs: predictions, effects, clusters and templates."""
