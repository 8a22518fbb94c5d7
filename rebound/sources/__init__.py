"""Readers for the input tables and parsers for uploaded report files."""
