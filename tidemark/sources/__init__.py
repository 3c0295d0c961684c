"""Readers of the tick store and decoders of landed archives, pages and feeds."""
