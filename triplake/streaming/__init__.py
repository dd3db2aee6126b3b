"""Ride message topics: decoding, windowed metrics, keyed sinks, archives and stream jobs."""
