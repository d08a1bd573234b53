"""Tests for the muster library."""
