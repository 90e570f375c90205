"""Column-level helpers: payload codecs, text, dates and number formats."""
