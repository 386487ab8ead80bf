"""Readers: the review topic, JSON-lines replays, the lake and URL lists."""
