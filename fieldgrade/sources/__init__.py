"""Readers for submissions, exports, scorecards and codebooks, and writers for results."""
