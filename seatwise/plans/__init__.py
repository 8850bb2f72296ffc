"""Query plans of the lifecycle analytics: models, revenue and usage analytics, quality."""
