"""Messenger analytics: message volume, conversations and the user graph."""
