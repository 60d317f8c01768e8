"""Readers and writers for each zone of the snapshot pipeline: landed, raw, staged and mart."""
