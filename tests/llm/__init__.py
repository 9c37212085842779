"""Tests for the training-data operators. All texts, people, numbers and keys in these tests are synthetic."""
