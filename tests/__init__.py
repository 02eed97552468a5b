"""Tests of the huegraph library."""
