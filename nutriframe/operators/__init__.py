"""Distributed operators: nutrient reshaping, order statistics, sampling, neighbours, scores."""
