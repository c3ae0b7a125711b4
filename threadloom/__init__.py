"""threadloom: Spark jobs that turn captured social-media timeline traffic into tables.

The library reads captured HTTP response bodies (home-timeline pages, conversation
detail pages and hand-saved single entries), unnests and normalises the posts they
hold, plans which posts still need their conversation fetched, and maintains an
append-only catalogue of post observations with time-based retention.

Every job is a DataFrame-to-DataFrame function built from Spark SQL built-ins;
nothing runs row-at-a-time Python.
"""

__version__ = "0.1.0"
