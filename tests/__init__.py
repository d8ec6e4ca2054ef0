"""Tests for hoopmart."""
