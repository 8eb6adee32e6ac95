"""Scans: delimited text, monthly yellow-cab files, JDBC tables and table folders."""
