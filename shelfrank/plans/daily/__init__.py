"""Jobs that compute and publish rankings: the daily run, backfills, catch-up, replays and exports."""
