"""pumpwatch: fleet-wide analytics for electric-submersible-pump oil wells on Spark.

Every operator takes and returns a Spark DataFrame keyed by ``well``, so one job
covers the whole fleet: cleaning raw sensor and production data, 30-minute
window means and slopes, nearest-neighbour estimates of discharge pressure,
flow rate and failure class, engineering status rules and the 3-hour and daily
roll-ups that the operations report shows.
"""

__version__ = "0.1.0"
