"""Readers for the engine's tables, raw logs and packed similarity lists."""
