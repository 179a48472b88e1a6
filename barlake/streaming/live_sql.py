"""Reference SQL (DuckDB dialect) for the streaming jobs.

Once every file has arrived, each live table equals its batch counterpart
over the whole table, so the batch statements state what the streams return.
"""

from __future__ import annotations

from barlake.plans.loading_sql import FEED_STATUS_SQL, LOAD_WAREHOUSE_SQL, LOADED_PANEL_SQL
from barlake.plans.views_sql import DAILY_RETURNS_SQL, _with_panel

STREAM_DAILY_RETURNS_SQL = DAILY_RETURNS_SQL

STREAM_VOLUME_SPIKES_SQL = _with_panel(
    "SELECT date, ticker, sector_name, actual_volume, avg_volume_20d, volume_ratio "
    "FROM panel WHERE is_volume_spike")

STREAM_FEED_STATUS_SQL = FEED_STATUS_SQL

STREAM_LOAD_PRICES_SQL = LOAD_WAREHOUSE_SQL

LIVE_INDICATORS_SQL = LOADED_PANEL_SQL
