"""Machine learning models trained on reviews, ratings and friendships."""
