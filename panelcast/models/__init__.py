"""Learned stages: standardisation, boosted trees, a data-parallel neural network and the blended forecast model."""
