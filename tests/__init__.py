"""Tests for the playledger package."""
