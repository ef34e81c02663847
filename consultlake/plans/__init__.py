"""Default configuration and whole-job plans: guarded publish, snapshot store and backfill."""
