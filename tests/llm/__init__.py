"""Tests for the corpus operators. All test texts, including the toxic examples, are synthetic."""
