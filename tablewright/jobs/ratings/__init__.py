"""Analytics jobs for student movie ratings."""
