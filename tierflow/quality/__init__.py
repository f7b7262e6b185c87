"""Data quality jobs that audit rejected, superseded and restated records and assess the impact of rule changes."""
