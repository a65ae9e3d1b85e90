"""DataFrame-to-DataFrame transformations.

Operators do not publish output. They compare strings exactly and expect missing numeric values to be null, as
returned by the readers in `fleetgauge.sources`.
"""
