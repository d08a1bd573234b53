"""Tests for the corpus operators. All test texts and credentials are synthetic."""
