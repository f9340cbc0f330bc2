"""Models trained on posts, tag counts and case metrics."""
