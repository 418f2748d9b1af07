"""Shared test helpers. All names, words and messages here and in the tests are synthetic."""
