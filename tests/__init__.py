"""Tests for the library. All rows they generate are synthetic."""
