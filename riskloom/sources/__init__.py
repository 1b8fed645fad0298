"""Readers for the lender's tables and files, and storage for job outputs."""
