"""Weakly supervised toxicity scoring: noisy labeling functions, a label model and a linear classifier."""
