"""Topic readers, JSON codecs, sinks and keyed upserts."""
