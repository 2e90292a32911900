"""The order-management warehouse: its stages, models, runs, checks and named jobs."""
