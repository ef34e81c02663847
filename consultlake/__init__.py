"""consultlake: Spark jobs that turn landed public-consultation responses into one published listing table.

Flat-feed portals answer with a JSON array of consultation records; project portals answer with paged
JSON envelopes and hide an access token in their homepage. The package validates and parses those
landed bodies, standardises both families to one ten-column schema, derives status and agency from
ordered rules, and publishes a run only after its guards pass. Every operator is a plain
``DataFrame -> DataFrame`` function, so the same code serves one run or a whole archive.
"""

__version__ = "0.1.0"
