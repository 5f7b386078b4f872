"""Readers and writers for the input folder, the stream, the lake zones and the catalog."""
