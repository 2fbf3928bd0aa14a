"""sightline: Spark jobs for bird-sighting monitoring data.

Loads landed sighting and assessment feeds, stages and enriches sightings with
backbone names and conservation status, checks quality, and summarises common
and rare species by country, date and time of day. See ``sightline.plans`` for
the runnable jobs and ``sightline.cli`` for the command-line runner.
"""
