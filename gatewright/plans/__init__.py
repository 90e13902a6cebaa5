"""Query patterns that keep tasks balanced under key skew."""
