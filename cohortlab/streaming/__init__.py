"""Structured Streaming jobs: keyed current state, quarantine, hourly counts, exactly-once feeds."""
