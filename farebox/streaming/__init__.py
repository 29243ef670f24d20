"""The ride stream: JSON codec, event-time windows and keyed result tables."""
