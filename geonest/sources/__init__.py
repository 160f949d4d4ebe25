"""Readers and decoders for each raw input of the registry."""
