"""Readers and writers for the library's input and output formats."""
