"""Readers and writers for input tables, data exchange files and job output folders."""
