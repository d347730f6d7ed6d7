"""Iterative graph algorithms over site links and observed page transitions."""
