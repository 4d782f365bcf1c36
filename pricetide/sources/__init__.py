"""Readers for daily CSV drops, manual uploads, the Delta-format lake and archived datasets."""
