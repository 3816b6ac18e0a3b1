"""Tests for the Daybook library. All data built by the tests is synthetic."""
