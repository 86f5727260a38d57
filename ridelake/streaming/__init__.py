"""Ride-message streams: decoding, event-time windows, sessions and keyed sinks."""
