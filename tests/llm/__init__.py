"""Tests for the LLM training corpus operators."""
