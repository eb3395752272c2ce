"""Solvers for one window's tour assignment problem, run inside a Spark task.

Upstream Spark stages have already reduced each window to the top ``depth`` tours per station, so
these helpers process a few thousand rows regardless of the number of trips and readings.
"""
