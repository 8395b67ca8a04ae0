"""Tests for the corpus operators. All texts, names, addresses and credentials are synthetic."""
