"""Readers that turn raw feeds (key-value text, JSON documents, CSV, pickle and
MessagePack files, the change log) into DataFrames of raw records."""
