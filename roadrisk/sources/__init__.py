"""Readers for the input tables, delivered CSV files and workbook folders."""
