"""Readers and writers: the broker feed, the relay log and counter tables."""
