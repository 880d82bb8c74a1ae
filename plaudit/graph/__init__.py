"""Friendship graph algorithms.

Each row is a directed edge: ``src`` lists ``dst`` as a friend. Degree statistics count the raw
rows. Everywhere else, *friends* are two distinct non-null users connected by at least one edge in
either direction.
"""
