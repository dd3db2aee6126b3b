"""DataFrame-to-DataFrame operators over trips, models, reports and checks."""
