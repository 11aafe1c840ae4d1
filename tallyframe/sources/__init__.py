"""Readers for stored tables, folders of files, and CSV and XLSX content."""
