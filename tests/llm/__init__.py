"""Tests of the text-corpus operators."""
