"""Training-data operators: deduplication, privacy, quality, mixing, scoring, tokenizing.

Each module holds one operator with a general interface. ``jobs`` applies them
to whole tables with production settings.
"""
