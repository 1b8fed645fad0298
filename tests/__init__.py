"""Tests for riskloom."""
