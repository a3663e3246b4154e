"""Structured Streaming jobs over the order-line landing folder.

Every stream runs with ``availableNow``: it drains the files not yet
processed and stops, and its checkpoint makes the next run resume exactly
after the last committed file, so stops and reruns neither lose nor repeat lines.
"""
