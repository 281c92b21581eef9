"""Readers for tables, the topic, the raw archive and the weather provider."""
