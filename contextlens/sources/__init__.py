"""Readers and writers: post tables, raw archive lines, the lexicon, result sinks."""
