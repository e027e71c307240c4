"""Streams that keep a result current as rows arrive."""
