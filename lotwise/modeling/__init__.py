"""Training, persistence, evaluation and scoring of boosted regression trees."""
