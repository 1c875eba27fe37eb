"""Tests for the corpus operators. All texts, addresses and account numbers are synthetic."""
