"""Recommendation and prediction models trained on votes, credits and indexed words."""
