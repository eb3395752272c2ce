"""Distributed planning of windows too large for one task, and valuation of trips and stations.

``parts`` prunes tours that an optimal plan does not need and splits the rest into independent
problems. ``districts`` spatially partitions problems that are still large. ``prices`` computes
consensus station prices across districts, which give an upper bound. ``search`` optimizes district
by district until the plan is close to that bound, and ``values`` reports the prices themselves.
"""
