"""Models that predict reachability from local neighbourhood features."""
