"""Indicator plans: each is a lazy DataFrame built from the operators."""
