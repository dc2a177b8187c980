"""Typed table scans, the landing-folder reader, the fact store and the JSON / CSV sinks."""
