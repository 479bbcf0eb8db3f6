"""Scoring, training and evaluation for the stage network and its auxiliary models."""
