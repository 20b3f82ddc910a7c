"""Streaming form of the device access state."""
