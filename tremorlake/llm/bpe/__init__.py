"""Byte-pair encoding and decoding with a tokenization automaton."""
