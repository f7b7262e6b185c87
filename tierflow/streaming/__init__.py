"""Streaming jobs over the sales data.

These jobs must not drop late rows or evict keys, so a watermark cannot bound their state. State is therefore
persisted in tables, and each micro-batch is aggregated and merged into them with regular batch operators. Unlike a
state store, these operators aggregate before the shuffle and split hot keys adaptively.
"""
