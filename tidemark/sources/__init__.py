"""Readers and writers: stored tables, ticker lists, wide quote sheets, CSV output."""
