"""DataFrame-to-DataFrame operators over monitoring data."""
