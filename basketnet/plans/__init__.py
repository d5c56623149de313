"""Composed plans: the item network, threshold sweeps and the batch and restartable jobs."""
