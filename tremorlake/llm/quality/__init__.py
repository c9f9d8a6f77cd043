"""A weakly supervised quality classifier, trained on heuristics instead of manual labels."""
