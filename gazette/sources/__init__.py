"""Readers for the portal's tables and for folders of CSV and XML files."""
