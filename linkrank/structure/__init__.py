"""Structural analysis of the link graph: reachability, rank sinks and rank contributions between pages."""
