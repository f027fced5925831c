"""Multi-step jobs that write tables: backfills, merges into the rollup table, feed landing."""
