"""sensorlake: Spark jobs for a city traffic-sensor feed and its open-data portal.

The package is a set of functions from DataFrames to DataFrames:

- ``sensorlake.functions``: column expressions for cleaning text, numbers, times and URLs.
- ``sensorlake.sources``: readers for landed XML snapshots, monthly history, landed files
  and stored portal pages.
- ``sensorlake.operators``: realtime and history analytics, quality rules, resource
  discovery and CSV conversion.
- ``sensorlake.plans``: end-to-end jobs that write tables (ingest, loads, the portal converter).
- ``sensorlake.streaming``: the same jobs kept up to date as files land.
"""

from sensorlake.session import build_session, checkpoint_root, lake_root

__all__ = ["build_session", "checkpoint_root", "lake_root"]
