"""Readers for the message-log archive, tuple feeds, text lines and dimensions."""
