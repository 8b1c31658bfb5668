"""Staging models and marts, implemented as DataFrame transformations.

`hailstone.plans.models` wires them together by name and publishes them.
"""
